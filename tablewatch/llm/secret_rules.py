"""Regex rules for detecting secrets."""

from typing import NamedTuple


class SecretRule(NamedTuple):
    """A detection rule. Its pattern must behave identically in Java and Python and never match the empty string.

    ``group`` is the capture group containing the secret, and must end where the match ends. Matches whose secret is
    shorter than ``min_length`` characters are dropped.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([a-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)

# The published formats of widely used credentials.
FORMAT_RULES = (
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,12}PRIVATE KEY(?: BLOCK)?-----([A-Za-z0-9+/=\s]{32,})",
        1,
    ),
    SecretRule(
        "jwt",
        r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{16,}",
    ),
    SecretRule(
        "auth_header",
        r"(?i)authorization: *(?:bearer|basic) +([a-z0-9+/_.~=-]{16,})",
        1,
    ),
    SecretRule("url_password", r"://[^\s:/@]{1,64}:([^\s:/@\[\]]{4,128})(?=@)", 1),
    SecretRule("session_access", r"(?<![A-Za-z0-9])ASIA[A-Z0-9]{16}(?![A-Za-z0-9])"),
    SecretRule("storage_key", r"AccountKey=([A-Za-z0-9+/]{86}==)", 1),
    SecretRule("github", r"gh[opsru]_[A-Za-z0-9]{36,}|github_pat_[A-Za-z0-9_]{60,}"),
    SecretRule("gitlab", r"glpat-[A-Za-z0-9_-]{20,}"),
    SecretRule("chat_bot", r"xox[abprs]-[A-Za-z0-9-]{20,}"),
    SecretRule("payment_key", r"[sr]k_live_[A-Za-z0-9]{20,}"),
    SecretRule("cloud_api_key", r"AIza[A-Za-z0-9_-]{35}"),
    SecretRule("package_registry", r"npm_[A-Za-z0-9]{36}|pypi-AgE[A-Za-z0-9_-]{50,}"),
)

RULES = BASE_RULES + FORMAT_RULES
