"""Sanitize rare JSON inputs that would exceed Spark's parser limits or lose numeric precision.

The parser allows 1,000 digits per number, 1,000 nesting levels and 50,000 characters per key. Only inputs that approach
these limits, or contain a number too precise for a decimal, are sent to the Python UDF.
"""

import decimal
import json
import re
import sys

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, octet_length, when

MAX_NESTING_DEPTH = 200
MAX_NAME_LENGTH = 20_000
MAX_DIGITS = 19

_TOKEN_PATTERN = re.compile(
    r"""(?P<string>"(?:[^"\\]++|\\.)*+"?)(?P<colon>[ \t\n\r]*+:)?
    | (?P<number>(?<![^\s,:\[])-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?(?![^\s,\]}]))
    | .""",
    re.VERBOSE | re.DOTALL,
)

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def sanitize_json(text: Column) -> Column:
    """Return a struct of Spark-parseable ``text`` and its ``long_names``, or null if no sanitizing is needed.

    The output is valid JSON if and only if the input is. Containers nested deeper than ``MAX_NESTING_DEPTH`` are
    emptied, and oversized top-level keys are moved to ``long_names`` (a map from placeholder to original key). Numbers
    are rounded to ``MAX_DIGITS`` digits such that rounding never makes them integral or equal to a shorter number.
    """

    @arrow_udf("struct<text string, long_names map<string, string>>")
    def sanitize_batch(texts: pa.Array) -> pa.Array:
        result_type = pa.struct(
            {"text": pa.string(), "long_names": pa.map_(pa.string(), pa.string())}
        )
        if texts.null_count == len(texts):
            return pa.nulls(len(texts), result_type)
        return pa.array(
            [text and _sanitize_text(text) for text in texts.to_pylist()], result_type
        )

    needs_sanitizing = (octet_length(text) > MAX_NAME_LENGTH) | text.rlike(
        rf"[0-9.]{{16}}(?:[eE]|[0-9.]{{20}})|\A(?:[^\[{{]*+[\[{{]){{{MAX_NESTING_DEPTH}}}+"
    )
    return sanitize_batch(when(needs_sanitizing, text))


def _sanitize_text(text: str) -> dict | None:
    """Sanitize one JSON string. Removed content is validated here, and Spark validates the rest."""
    stack, long_names = [[]], {}
    try:
        for match in _TOKEN_PATTERN.finditer(text):
            token = match[0]
            if token in ("[", "{"):
                stack.append([])
            elif token in ("]", "}") and len(stack) > 1:
                token = "".join([*stack.pop(), token])
                if len(stack) > MAX_NESTING_DEPTH:
                    token = json.dumps(type(json.loads(token, parse_constant=int))())
            elif match["number"]:
                token = _shorten_number(token)
            elif match["colon"] and len(match["string"]) > MAX_NAME_LENGTH:
                name, placeholder = (
                    json.loads(match["string"]),
                    f"{match.start():_>{MAX_NAME_LENGTH}}",
                )
                long_names |= (
                    {placeholder: name.encode(errors="replace").decode()}
                    if len(stack) == 2
                    else {}
                )
                token = f'"{placeholder}":'
            stack[-1].append(token)
    except ValueError:
        return None
    return (
        {"text": "".join(stack[0]), "long_names": long_names}
        if len(stack) == 1
        else None
    )


def _shorten_number(number: str) -> str:
    value = decimal.Context(
        MAX_DIGITS, decimal.ROUND_05UP, Emin=-300, Emax=300, traps=[]
    ).create_decimal(number)
    return f"{value:f}" if abs(value.adjusted()) < MAX_DIGITS else f"{value:e}"
