"""Reconstruct chat transcripts from an archive of messages that quote each other, using only built-in Spark functions.

Mail and forum dumps often lose their reply headers, but a reply still quotes its parent, with one more ``>`` for each
level of nesting. ``messages`` has an integer ``message_id``, ``sent_at`` of any orderable type, ``role`` and ``text``;
other columns are ignored.

- A passage is a paragraph at one quote level. Passage matching ignores case, punctuation and whitespace, so quotes may
  be re-wrapped and may omit paragraphs.
- Messages are ordered by ``sent_at``, nulls first, and then by id. A message can only reply to an earlier one.
- Duplicate messages that a quote cannot distinguish are paired with their replies in that order.
- Rows are deduplicated by id, keeping the first by time, role and body. Rows with a null id are dropped.
- A null text is treated as empty, and a null role as ``user``. Texts are never truncated. Empty input returns no rows.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    expr,
    floor,
    format_string,
    inline,
    length,
    lit,
    lower,
    map_from_arrays,
    md5,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    size,
    sort_array,
    spark_partition_id,
    struct,
    transform,
    unhex,
)

from tablewatch.frames import (
    checkpoint,
    checkpoint_with,
    join_lookup,
    checkpoint_and_measure,
    union_all,
    with_computed_column,
)
from tablewatch.llm.corpus import store

DEFAULT_ROLE = "user"
TURN_TEMPLATE = "<|im_start|>%s\n%s<|im_end|>\n"
TURNS_PER_ROW = 64

_QUOTE_MARKER_PATTERN = r"(?md)(?:^|\G)[ \t]*+>[ \t]*+"
_TRAILING_WHITESPACE_PATTERN = r"(?md)(?<![ \t\r])[ \t\r]++$"
_ATTRIBUTION_PATTERN = r"(?md)^(>*+)[^\n]{0,200} (?:wrote|writes):\n++(?=\1>)"
_PASSAGE_PATTERN = r"(?md)^(>*+)[^\n]++(?:\n\1(?!>)[^\n]++)*+"


def parse_messages(messages: DataFrame) -> DataFrame:
    """Run ``split_passages`` and deduplicate by id. Parsed rows are stored in the shared folder to avoid reparsing."""
    return _deduplicate_by_id(store(split_passages(messages), "messages"))


def split_passages(messages: DataFrame) -> DataFrame:
    """Parse messages into ``message_id``, ``order``, ``role``, ``body`` and ``passages`` (``level``, ``digest``).

    Rows with a null id are dropped. The body excludes quotes and the "... wrote:" attribution lines before them.
    Quotes can make up most of an archive, so they are hashed before any shuffle.
    """
    role, text = (col(name).cast("string") for name in ("role", "text"))
    normalized = regexp_replace(coalesce(text, lit("")), _QUOTE_MARKER_PATTERN, ">")
    cleaned = regexp_replace(
        regexp_replace(normalized, _TRAILING_WHITESPACE_PATTERN, ""),
        _ATTRIBUTION_PATTERN,
        "\n",
    )

    def fingerprint_passage(passage: Column) -> Column:
        alphanumeric = lower(regexp_replace(passage, r"[^\p{L}\p{N}]+", ""))
        level = length(regexp_extract(passage, "^>*", 0))
        return struct(
            level.alias("level"),
            unhex(md5(nullif(alphanumeric, lit("")))).alias("digest"),
        )

    valid_messages = messages.where("message_id IS NOT NULL")
    return with_computed_column(
        valid_messages,
        "paragraphs",
        regexp_extract_all(cleaned, lit(_PASSAGE_PATTERN), 0),
    ).select(
        "message_id",
        struct("sent_at", "message_id").alias("order"),
        coalesce(role, lit(DEFAULT_ROLE)).alias("role"),
        array_join(
            F.filter("paragraphs", lambda passage: ~passage.startswith(">")), "\n\n"
        ).alias("body"),
        F.filter(
            transform("paragraphs", fingerprint_passage),
            lambda passage: passage["digest"].isNotNull(),
        ).alias("passages"),
    )


def link_replies(parsed: DataFrame) -> DataFrame:
    """Return ``message_id``, ``order`` and ``parent_id`` for each message whose quotes match an earlier message.

    Each quoted passage votes for the earliest message that authored it. Many messages may share the same text, so it
    also casts a stronger vote for the earliest one that authored it in reply to the text quoted one level deeper. The
    parent comes from the shallowest quote level with a match, which skips over missing messages. Within that level the
    most votes win, with ties going to the latest message. If the parent has later duplicates, its replies are
    distributed across all copies.
    """
    first_digests = expr(
        "transform(levels, at -> passages[array_position(passages.level, at) - 1].digest)"
    )
    with_levels = with_computed_column(
        parsed, "levels", array_distinct("passages.level")
    )
    with_first_digests = with_computed_column(
        with_levels, "openings", map_from_arrays("levels", first_digests)
    )
    passages = with_first_digests.select("order", "openings", inline("passages"))
    context_digest = (
        "unhex(md5(concat(digest, nvl(try_element_at(openings, level + 1), X''))))"
    )
    match_keys = passages.selectExpr(
        "order",
        "level",
        f"stack(2, digest, 0, {context_digest}, 1) AS (clue, in_context)",
    )

    originals = (
        match_keys.where("level = 0")
        .groupBy("clue")
        .agg(F.min("order").alias("original"))
    )
    votes = join_lookup(
        match_keys.where("level > 0"), checkpoint_and_measure(originals), ["clue"]
    ).where("original < order")
    vote_counts = votes.groupBy("order", "level", "original").agg(
        F.sum("in_context").alias("strong"), count("*").alias("all")
    )
    best_matches = vote_counts.groupBy("order").agg(
        F.max(struct(-col("level"), "strong", "all", "original")).alias("best")
    )
    links = best_matches.selectExpr(
        "order",
        "best.original.message_id AS parent_id",
        "best.strong > 0 AS in_context",
    )
    return _reassign_duplicate_parents(links, parsed).select(
        "order.message_id", "order", "parent_id"
    )


def build_threads(messages: DataFrame) -> DataFrame:
    """Assign each message to a conversation.

    Returns ``message_id``, ``parent_id``, ``conversation_id``, a zero-based ``turn``, ``role`` and ``body``.
    A conversation is a reply chain identified by its first message. The earliest reply to a message continues its
    conversation and each later reply starts a new one, so every message belongs to exactly one conversation.
    """
    parsed = parse_messages(messages)
    replies = checkpoint(link_replies(parsed))
    first_replies = replies.groupBy("parent_id").agg(
        F.min("order")["message_id"].alias("message_id")
    )
    thread_positions = checkpoint_and_measure(
        replies.drop("order").join(
            _resolve_chain_heads(first_replies), "message_id", "left"
        )
    )
    threaded = join_lookup(parsed, thread_positions, ["message_id"], "left")
    conversation_id = coalesce("head", "message_id")
    turn = coalesce("turn", lit(0))
    return threaded.select(
        "message_id",
        "parent_id",
        conversation_id.alias("conversation_id"),
        turn.alias("turn"),
        "role",
        "body",
    )


def format_chats(
    messages: DataFrame,
    template: str = TURN_TEMPLATE,
    turns_per_row: int = TURNS_PER_ROW,
) -> DataFrame:
    """Render ``build_threads`` conversations as ``chat`` text, formatting each turn's role and body with ``template``.

    Also returns ``conversation_id``, ``part``, ``replies_to`` (the parent of the row's first message), ``n_turns`` and
    ``message_ids``. Conversations longer than ``turns_per_row`` turns are split into parts to bound the row size.
    """
    parts = build_threads(messages).groupBy(
        "conversation_id", floor(col("turn") / turns_per_row).alias("part")
    )
    turn_text = format_string(template, "role", "body").alias("said")
    aggregated = parts.agg(
        sort_array(
            collect_list(struct("turn", "message_id", "parent_id", turn_text))
        ).alias("turns")
    )
    return aggregated.select(
        "conversation_id",
        "part",
        col("turns")[0]["parent_id"].alias("replies_to"),
        size("turns").cast("long").alias("n_turns"),
        col("turns.message_id").alias("message_ids"),
        array_join("turns.said", "").alias("chat"),
    )


def _deduplicate_by_id(parsed: DataFrame) -> DataFrame:
    """Keep one row per id. Ids are counted first so that only rows with duplicate ids are sorted and compared."""
    duplicate_ids = checkpoint_and_measure(
        parsed.groupBy("message_id").agg(count("*").alias("copies")).where("copies > 1")
    )
    if not duplicate_ids.count:
        return parsed
    flagged = join_lookup(parsed, duplicate_ids, ["message_id"], "left")
    first_row = F.min(struct("order", "role", "body", "passages")).alias("first")
    deduplicated = (
        flagged.where("copies IS NOT NULL")
        .groupBy("message_id")
        .agg(first_row)
        .select("message_id", "first.*")
    )
    return flagged.where("copies IS NULL").drop("copies").unionByName(deduplicated)


def _reassign_duplicate_parents(links: DataFrame, parsed: DataFrame) -> DataFrame:
    """Reassign each reply to the earliest unanswered copy of its parent, or the latest prior copy if all are answered.

    Messages are duplicates if their unquoted passages match. For a link found ``in_context``, they must also reply to
    the same text.
    """
    body_digests = "filter(passages, passage -> passage.level = 0).digest"
    quoted_digest = "get(filter(passages, passage -> passage.level = 1).digest, 0)"
    body_hash, context_hash = (
        f"unhex(md5(to_json(struct({fields}))))"
        for fields in (body_digests, f"{body_digests}, array({quoted_digest})")
    )
    with_body = parsed.where(array_contains("passages.level", 0))
    fingerprints = with_body.selectExpr(
        "order",
        f"stack(2, {body_hash}, false, {context_hash}, true) AS (wording, in_context)",
    )
    fingerprint_counts = fingerprints.groupBy("wording", "in_context").agg(
        F.min("order")["message_id"].alias("parent_id"), count("*").alias("copies")
    )
    duplicates = checkpoint_and_measure(
        fingerprint_counts.where("copies > 1").drop("copies")
    )
    if not duplicates.count:
        return links

    links = checkpoint(
        join_lookup(links, duplicates, ["parent_id", "in_context"], "left")
    )
    originals = join_lookup(
        fingerprints, duplicates.select("wording"), ["wording"]
    ).selectExpr("wording", "order", "1 AS step")
    replies = links.where("wording IS NOT NULL").selectExpr(
        "wording", "order", "-1 AS step"
    )
    ranked = checkpoint(_queue_ranks(originals.union(replies)))
    parents = checkpoint_and_measure(
        ranked.where("step > 0").selectExpr(
            "wording", "rank", "order.message_id AS parent_id"
        )
    )
    reassigned = join_lookup(ranked.where("step < 0"), parents, ["wording", "rank"])
    return (
        links.where("wording IS NULL")
        .select("order", "parent_id")
        .union(reassigned.select("order", "parent_id"))
    )


def _queue_ranks(events: DataFrame) -> DataFrame:
    """Rank the originals (``step`` 1) within each ``wording``, and give each reply (-1) the ``rank`` of its parent.

    A reply's rank is the running reply count minus the number of replies that had no unanswered original. That number
    is how far the minimum of the running sum of steps is below 0. Sums are computed per range partition and carried
    forward, so a single ``wording`` can span many tasks.
    """
    partitioned = checkpoint(
        events.repartitionByRange("wording", "order").withColumn(
            "slice", spark_partition_id()
        )
    )
    running_window = (
        Window.partitionBy("wording", "slice")
        .orderBy("order", "step")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_totals = partitioned.withColumns(
        {
            "balance": F.sum("step").over(running_window),
            "replies": count_if(col("step") < 0).over(running_window),
        }
    ).withColumn("lowest", F.min("balance").over(running_window))

    partition_totals = running_totals.groupBy("wording", "slice").agg(
        F.sum("step").alias("balance"),
        F.max("replies").alias("replies"),
        F.min("balance").alias("lowest"),
    )
    preceding_window = (
        Window.partitionBy("wording")
        .orderBy("slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_sums = {
        f"past_{name}": coalesce(F.sum(name).over(preceding_window), lit(0))
        for name in ("balance", "replies")
    }
    prefix_min = (
        F.min(col("past_balance") + col("lowest"))
        .over(preceding_window)
        .alias("past_lowest")
    )
    partition_offsets = checkpoint_and_measure(
        partition_totals.withColumns(prefix_sums).select(
            "wording", "slice", *prefix_sums, prefix_min
        )
    )
    rank_offset = "IF(step > 0, past_balance + balance, least(0, past_lowest, past_balance + lowest))"
    rank = f"past_replies + replies + {rank_offset} AS rank"
    return join_lookup(
        running_totals, partition_offsets, ["wording", "slice"]
    ).selectExpr("wording", "order", "step", rank)


def _resolve_chain_heads(links: DataFrame) -> DataFrame:
    """Find each linked message's chain ``head`` and its distance from it, using pointer doubling.

    After ``n`` iterations a message points either ``2 ** n`` turns back or at its head. Only the former are advanced,
    and no two of them point at the same message, so the joins have no hot key. Resolved rows are not rewritten.
    """
    pointers = links.select(
        "message_id", col("parent_id").alias("head"), lit(1).cast("long").alias("turn")
    )
    resolved, jump_distance = [], 1
    while True:
        checkpointed, metrics = checkpoint_with(pointers, longest=F.max("turn"))
        all_pointers = union_all([*resolved, checkpointed.rows])
        if (metrics["longest"] or 0) < jump_distance:
            return all_pointers
        resolved.append(checkpointed.rows.where(col("turn") < jump_distance))
        next_hops = all_pointers.selectExpr(
            "message_id AS head", "head AS further", "turn AS more"
        )
        joined = checkpointed.rows.where(col("turn") == jump_distance).join(
            next_hops, "head", "left"
        )
        pointers = joined.selectExpr(
            "message_id", "nvl(further, head) AS head", "turn + nvl(more, 0) AS turn"
        )
        jump_distance *= 2
