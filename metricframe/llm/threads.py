"""Reconstruct chat conversations from messages that quote each other, such as emails and forum posts.

Quoted passages are normalised, hashed and joined to the message they first appeared in, which identifies
each message's parent. Reply chains become conversations, with all quotes removed.
Everything runs in plain Spark SQL, and no step holds a whole conversation in one task. After the first pass,
the quotes (most of a mail archive's bytes) are reduced to one hash per quote level. Only levels that do not
match an earlier message's full text are re-read and matched by lines, sentences and word shingles.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metricframe.llm.tables import deduplicate_by_id
from metricframe.operators.ordered import OrderedGroups, last_before, count_before
from metricframe.operators.skew import LookupTable, broadcast_if_small, join_salted
from metricframe.sources.scratch import materialize_to_parquet

_QUOTE_PREFIX_PATTERN = r"^[ \t>]*+"
# A line such as "On Monday, Ada wrote:" right before a deeper quote, in English, German, French or Spanish.
_ATTRIBUTION_PATTERN = (
    r"(?md)^((?:[ \t>]*>)?+)(?=.*+(?<=:)\n(?:(?!\1[ \t]*+>)[ \t\r\f>]*+\n)*+\1[ \t]*+>)"
    r".*\b(?:wrote|writes|schrieb|a écrit|escribió)(?!\p{L}).*+\n"
)
_CODE_FENCE_PATTERN = r"(?md)^(?= {0,3}(?:```[^`\n]*+$|````|~~~))"
# A Unicode noncharacter (reserved for internal use) that escapes quote markers inside fenced code blocks.
_CODE_ESCAPE_MARKER = "\ufdd0"
_WORD_PATTERN = r"[\p{IsHan}\p{IsHiragana}\p{IsKatakana}]|[\p{L}\p{N}]++"


def build_threads(
    messages: DataFrame, min_passage_chars: int = 12, messages_per_part: int = 64
) -> DataFrame:
    """Build threads from rows of `conv_id`, `turn`, `role` and `text`. Each message belongs to exactly one thread.

    A message's parent is an earlier message in the same `conv_id`, chosen at the shallowest quote level with
    a match: the message whose full text equals the quote, or else the one with the most quoted characters.
    Ties go to the later message. Passages are lines and sentences of any length. Matching ignores attribution
    lines, case and line wrapping, as well as non-alphanumeric characters unless a line contains nothing else.
    A match of fewer than `min_passage_chars` characters within a longer quote may be coincidental, so it is
    used only if no level has a confident match. Levels without a confident match may quote partial sentences
    and fall back to three-word shingles: they match if at least half of their shingles occur in earlier
    messages, and the message that introduced the most wins. Without a matching quote, the parent is the
    preceding message. The first reply to a message continues its thread; each further reply starts a new one.

    Returns one row per thread and `part` of up to `messages_per_part` messages: `conv_id`, `thread_id`, `part`,
    `n_messages`, `prompt` (the parent of the part's first message, if any), `messages` in reply order (`turn`,
    `role`, `text`, `parent_turn`, the `quote_level` that identified the parent, and `unmatched_quotes`), and
    `chat` (the prompt and messages in ChatML).

    No content is lost. Lines in fenced code blocks are never treated as quotes. A level that is not fully
    matched by earlier messages is kept in `unmatched_quotes`, which also becomes the `text` of a message
    with no unquoted text and no match.

    Duplicate rows are dropped. A null `conv_id` forms its own conversation, null turns sort first, and
    messages with equal turns are ordered by hash. A null text defaults to empty and a null role to `unknown`.
    Other input columns are ignored, regardless of their names.
    """
    if messages_per_part < 1:
        raise ValueError("a part must hold at least one message")
    role = F.coalesce("role", F.lit("unknown"))
    text = F.coalesce("text", F.lit(""))
    # Wrapping the id and turn in a struct makes the join key null-safe.
    message_id = F.struct("conv_id", "turn", F.xxhash64(role, text))
    messages = messages.select(
        message_id.alias("id"),
        role.alias("role"),
        _escape_code_blocks(text).alias("text"),
    )
    parsed = deduplicate_by_id(materialize_to_parquet(_parsed(messages)), "id")
    message_numbers = LookupTable(_number_messages(parsed), ["id"])
    level_matches = _match_quote_levels(
        messages, parsed, message_numbers, max(min_passage_chars, 1)
    )
    parent_links = materialize_to_parquet(
        message_numbers.rows.join(
            _resolve_quoted_parents(level_matches), "number", "left"
        )
        .withColumn("link", F.coalesce("quoted", "preceding"))
        .select("id", "number", "link.*", "unmatched_quotes")
    )
    positions = broadcast_if_small(
        _assign_thread_positions(parent_links).join(parent_links, "number")
    )
    is_all_unmatched = (F.col("text") == "") & F.col("quote_level").isNull()
    threaded = parsed.join(positions, "id").withColumn(
        "text", F.coalesce(F.when(is_all_unmatched, F.col("unmatched_quotes")), "text")
    )

    is_part_start = F.col("position") % messages_per_part == 0
    prompt_numbers = broadcast_if_small(
        positions.filter(is_part_start)
        .select(F.col("parent").alias("number"))
        .dropna()
        .distinct()
    )
    prompts = threaded.join(prompt_numbers, "number", "left_semi").selectExpr(
        "number AS parent", "struct(id.turn, role, text) AS prompt"
    )
    message = F.struct(
        "position",
        "id.turn",
        "role",
        "text",
        "parent_turn",
        "quote_level",
        "unmatched_quotes",
    )
    parts = threaded.groupBy(
        "id.conv_id",
        "thread_id",
        F.expr(f"position div {messages_per_part}").alias("part"),
    ).agg(
        F.sort_array(F.collect_list(message)).alias("messages"),
        F.max(F.when(is_part_start, F.col("parent"))).alias("parent"),
    )
    prompt_chatml = F.when(F.col("prompt").isNotNull(), _format_chatml(F.col("prompt")))
    return (
        LookupTable(prompts, ["parent"])
        .attach(parts, how="left")
        .select(
            "conv_id",
            "thread_id",
            "part",
            F.size("messages").alias("n_messages"),
            "prompt",
            F.transform(
                "messages", lambda message: message.dropFields("position")
            ).alias("messages"),
            F.concat_ws(
                "", prompt_chatml, F.transform("messages", _format_chatml)
            ).alias("chat"),
        )
    )


def _escape_code_blocks(text: Column) -> Column:
    def escape_segment(segment: Column, index: Column) -> Column:
        return F.when(
            index % 2 == 1,
            F.regexp_replace(segment, r"(?md)^(?=[ \t]*+>)", _CODE_ESCAPE_MARKER),
        ).otherwise(segment)

    escaped = F.substr(
        F.array_join(
            F.transform(
                F.split(F.concat(F.lit("\n"), text), _CODE_FENCE_PATTERN),
                escape_segment,
            ),
            "",
        ),
        F.lit(2),
    )
    return F.when(text.contains("```") | text.contains("~~~"), escaped).otherwise(text)


def _with_lines(messages: DataFrame) -> DataFrame:
    """Add `lines`, holding the quote `level` (0 if unquoted) and `text` of each non-attribution line."""
    body = F.regexp_replace(
        F.replace("text", F.lit("\r\n"), F.lit("\n")), _ATTRIBUTION_PATTERN, ""
    )
    lines = F.transform(
        F.split(body, "\n"),
        lambda line: F.struct(_quote_depth(line).alias("level"), line.alias("text")),
    )
    return messages.withColumn("lines", lines)


def _quote_depth(line: Column) -> Column:
    return F.length(
        F.translate(F.regexp_extract(line, _QUOTE_PREFIX_PATTERN, 0), " \t", "")
    )


def _lines_at_level(level: Column | int) -> Column:
    return F.filter("lines", lambda line: line.level == level)["text"]


def _lowercase_alphanumerics(line: Column, also: str = "") -> Column:
    # Most removed characters are spaces, and a literal replace strips them faster than the regex.
    return F.regexp_replace(
        F.replace(F.lower(line), F.lit(" ")), rf"[^\p{{L}}\p{{N}}{also}]", ""
    )


def _normalise_line(line: Column) -> Column:
    """Return a line's lowercased alphanumerics, or its symbols if it has none (e.g. an emoji-only line)."""
    return F.when(
        line.rlike(r"[\p{L}\p{N}]"), _lowercase_alphanumerics(line)
    ).otherwise(F.regexp_replace(line, r"^[ \t>]++|\s++", ""))


def _parsed(messages: DataFrame) -> DataFrame:
    """Parse each row into `id`, `role`, unquoted `text` and `wholes` (each `level` with its full-text hash `key`)."""

    def normalise_level(level: Column) -> Column:
        words = F.array_join(F.transform(_lines_at_level(level), _normalise_line), "")
        return F.struct(level.alias("level"), words.alias("words"))

    def hash_level(level_text: Column) -> Column:
        return F.struct(
            level_text.level.alias("level"),
            F.xxhash64(level_text.words, "id.conv_id").alias("key"),
        )

    level_texts = F.filter(
        F.transform(F.array_distinct("lines.level"), normalise_level),
        lambda level_text: level_text.words != "",
    )
    without_quotes = F.btrim(F.array_join(_lines_at_level(0), "\n"), F.lit("\n"))
    unquoted_text = F.replace(
        F.when(F.array_max("lines.level") > 0, without_quotes).otherwise(F.col("text")),
        F.lit(_CODE_ESCAPE_MARKER),
    )
    return _with_lines(messages).select(
        "id",
        "role",
        unquoted_text.alias("text"),
        F.transform(level_texts, hash_level).alias("wholes"),
    )


def _extract_passages(level: Column, min_chars: int) -> Column:
    """Extract a `level`'s distinct lines and sentences as hashed `passages`.

    `sure_chars` is the number of characters needed for a confident match.
    Empty lines and lines at other levels end a sentence.
    """

    def normalise_with_periods(line: Column) -> Column:
        normalised = F.when(
            line.level == level,
            _lowercase_alphanumerics(
                F.regexp_replace(line.text, "[!?]", "."), also="."
            ),
        )
        return F.coalesce(normalised, F.lit(""))

    def hash_passage(passage: Column) -> Column:
        return F.struct(
            F.xxhash64(passage, "id.conv_id").alias("key"),
            F.length(passage).alias("n_chars"),
        )

    lines = F.transform(_lines_at_level(level), _normalise_line)
    punctuated_lines = F.transform(
        F.transform("lines", normalise_with_periods),
        lambda line: F.when(line == "", ".").otherwise(line),
    )
    passages = F.array_remove(
        F.array_union(lines, F.split(F.array_join(punctuated_lines, ""), r"\.")), ""
    )
    return F.struct(
        level.alias("level"),
        F.least(F.length(F.array_join(lines, "")), F.lit(min_chars)).alias(
            "sure_chars"
        ),
        F.transform(passages, hash_passage).alias("passages"),
    )


def _reread(
    messages: DataFrame, unmatched_levels: DataFrame, min_chars: int
) -> DataFrame:
    """Re-parse conversations with `unmatched_levels` into `id`, unquoted passage `keys` and those levels as `quotes`."""

    def extract_quote(level: Column) -> Column:
        raw_lines = F.filter(
            F.split("text", r"\r?\n"), lambda line: _quote_depth(line) == level
        )
        return _extract_passages(level, min_chars).withField(
            "text", F.array_join(raw_lines, "\n")
        )

    levels_by_id = broadcast_if_small(
        unmatched_levels.groupBy("id").agg(F.collect_list("level").alias("levels"))
    )
    candidates = _with_lines(
        _filter_by_conversations(unmatched_levels, messages).join(
            levels_by_id, "id", "left"
        )
    )
    keys = _extract_passages(F.lit(0), min_chars).passages["key"]
    reparsed = candidates.select(
        "id", keys.alias("keys"), F.transform("levels", extract_quote).alias("quotes")
    )
    return deduplicate_by_id(materialize_to_parquet(reparsed), "id")


def _filter_by_conversations(target_ids: DataFrame, messages: DataFrame) -> DataFrame:
    conversation = F.struct("id.conv_id").alias("conversation")
    conversations = LookupTable(
        target_ids.select(conversation).distinct(), ["conversation"]
    )
    return conversations.attach(
        messages.select("id", "text", conversation), how="left_semi"
    )


def _number_messages(parsed: DataFrame) -> DataFrame:
    """Assign each `id` a sequence `number`, ordered by conversation and turn, and link it to the `preceding` message."""
    ordered_ids = OrderedGroups.of_ranges(parsed.select("id"), ["id"])
    is_reply = F.col("previous").isNotNull() & F.col("previous.conv_id").eqNullSafe(
        F.col("id.conv_id")
    )
    preceding = F.when(
        is_reply,
        _parent_link(
            F.col("number") - 1, F.col("previous.turn"), F.lit(None).cast("int")
        ),
    )
    numbered = ordered_ids.fold(
        number=count_before(), previous=last_before(F.col("id"))
    ).rows
    return numbered.select("id", "number", preceding.alias("preceding"))


def _match_quote_levels(
    messages: DataFrame, parsed: DataFrame, message_numbers: LookupTable, min_chars: int
) -> DataFrame:
    """Return the best match (`vote`) per `number` and quote `level`, plus its text as `unmatched` unless fully matched.

    A level that equals an earlier message's full text skips further matching, since no partial match can outrank it.
    """
    level_keys = message_numbers.attach(
        parsed.select("id", "wholes"), ["number"]
    ).select("number", F.inline("wholes"))
    source_keys = parsed.select(
        "id",
        F.filter("wholes", lambda level_key: level_key.level == 0)["key"].alias("keys"),
    )
    level_matches = materialize_to_parquet(
        _with_source_messages(
            level_keys.filter("level > 0"), source_keys, message_numbers
        ).select(
            "number",
            "level",
            _match_score(F.lit(True), F.lit(0).cast("bigint")).alias("vote"),
        )
    )
    matched_levels = _mark_fully_matched(level_matches.filter("vote IS NOT NULL"))
    if level_matches.filter("vote IS NULL").isEmpty():
        return matched_levels
    unmatched_levels = level_matches.filter("vote IS NULL").join(
        message_numbers.rows.select("id", "number"), "number"
    )
    return matched_levels.union(
        _match_by_passages(
            _reread(messages, unmatched_levels, min_chars), parsed, message_numbers
        )
    )


def _match_by_passages(
    reparsed: DataFrame, parsed: DataFrame, message_numbers: LookupTable
) -> DataFrame:
    """Match quote levels by lines and sentences, falling back to shingles. Same output as `_match_quote_levels`."""
    quotes = message_numbers.attach(reparsed.select("id", "quotes"), ["number"]).select(
        "id", "number", F.inline("quotes")
    )
    passages = quotes.select("number", "level", "sure_chars", F.inline("passages"))
    level_matches = materialize_to_parquet(
        _with_source_messages(passages, reparsed.select("id", "keys"), message_numbers)
        .groupBy("number", "level", "original")
        .agg(
            _match_score(
                F.sum("n_chars") >= F.max("sure_chars"), F.sum("n_chars")
            ).alias("vote")
        )
        .groupBy("number", "level")
        .agg(
            F.max("vote").alias("vote"), F.expr("min(original IS NOT NULL) AS is_found")
        )
    )
    matched_levels = _mark_fully_matched(level_matches.filter("is_found"))
    if level_matches.filter("NOT is_found").isEmpty():
        return matched_levels
    unmatched_levels = quotes.select("id", "number", "level", "text").join(
        level_matches.filter("NOT is_found"), ["number", "level"]
    )
    return matched_levels.union(
        _match_by_shingles(
            materialize_to_parquet(unmatched_levels), parsed, message_numbers
        )
    )


def _match_by_shingles(
    quotes: DataFrame, parsed: DataFrame, message_numbers: LookupTable
) -> DataFrame:
    """Match the `text` of `quotes` by shingles, keeping any confident passage `vote`. Same output as `_match_quote_levels`."""
    candidates = _filter_by_conversations(quotes, parsed)
    shingles = _with_shingles(quotes).select(
        "number", "level", F.explode_outer("keys").alias("key")
    )
    overlaps = (
        _with_source_messages(
            shingles, _with_shingles(candidates).select("id", "keys"), message_numbers
        )
        .groupBy("number", "level", "original")
        .count()
        .groupBy("number", "level")
        .agg(
            F.max(_match_score(F.lit(True), F.col("count"))).alias("partial"),
            F.expr("sum(if(original IS NULL, 0, count)) / sum(count) AS share"),
        )
    )
    return quotes.join(overlaps, ["number", "level"]).selectExpr(
        "number",
        "level",
        "if(share >= 0.5 AND vote.is_sure IS NOT TRUE, partial, vote)",
        "if(share < 1, text, NULL)",
    )


def _mark_fully_matched(level_matches: DataFrame) -> DataFrame:
    return level_matches.selectExpr(
        "number", "level", "vote", "string(NULL) AS unmatched"
    )


def _match_score(is_confident: Column, match_size: Column) -> Column:
    """Return a sortable score struct for a row's `original`, or null if it has none. The highest score wins."""
    score = F.struct(
        is_confident.alias("is_sure"), match_size.alias("size"), "original"
    )
    return F.when(F.col("original").isNotNull(), score)


def _with_shingles(texts: DataFrame) -> DataFrame:
    """Add `keys`, the distinct hashes of the text's three-word shingles."""
    shingle_hash_sql = "(word, i) -> xxhash64(words[i], words[i + 1], word, id.conv_id)"
    tokenized = texts.withColumn(
        "words",
        F.explode(
            F.array(F.regexp_extract_all(F.lower("text"), F.lit(_WORD_PATTERN), 0))
        ),
    )
    return tokenized.withColumn(
        "keys",
        F.expr(
            f"array_distinct(transform(slice(words, 3, size(words)), {shingle_hash_sql}))"
        ),
    )


def _with_source_messages(
    quoted_keys: DataFrame, source_keys: DataFrame, message_numbers: LookupTable
) -> DataFrame:
    """Add `original`: the number and turn of the first message containing each quoted `key`, if it precedes the quote."""
    first_occurrences = (
        message_numbers.attach(source_keys, ["number"])
        .select("number", "id.turn", F.explode("keys").alias("key"))
        .groupBy("key")
        .agg(F.min("number").alias("first"), F.min_by("turn", "number").alias("turn"))
    )
    source_message = F.when(
        F.col("first") < F.col("number"),
        F.struct(F.col("first").alias("number"), "turn"),
    )
    return join_salted(quoted_keys, first_occurrences, ["key"], "left").withColumn(
        "original", source_message
    )


def _resolve_quoted_parents(level_matches: DataFrame) -> DataFrame:
    """Return a link to the best-matching parent (`quoted`) and the `unmatched_quotes` for each `number` with quotes."""
    rank = F.expr(
        "if(vote IS NULL, NULL, struct(vote.is_sure, -level AS nearness, vote.original))"
    )
    unmatched = F.sort_array(
        F.collect_list(
            F.when(F.col("unmatched").isNotNull(), F.struct("level", "unmatched"))
        )
    )
    best_matches = level_matches.groupBy("number").agg(
        F.max(rank).alias("best"),
        F.array_join(unmatched["unmatched"], "\n").alias("left"),
    )
    link = _parent_link(
        F.col("best.original.number"),
        F.col("best.original.turn"),
        -F.col("best.nearness"),
    )
    quoted_parent = F.when(F.col("best").isNotNull(), link)
    return best_matches.select(
        "number",
        quoted_parent.alias("quoted"),
        F.nullif("left", F.lit("")).alias("unmatched_quotes"),
    )


def _parent_link(parent: Column, parent_turn: Column, quote_level: Column) -> Column:
    return F.struct(
        parent.alias("parent"),
        parent_turn.alias("parent_turn"),
        quote_level.alias("quote_level"),
    )


def _assign_thread_positions(parent_links: DataFrame) -> DataFrame:
    """Assign each `number` a `thread_id` (the number of its thread's first message) and a `position`.

    Uses pointer jumping: each message points to the ancestor `position` steps back, and each iteration doubles
    that distance. Threads do not branch, so no two unresolved messages share a target and no join has a hot key.
    """
    first_replies = (
        parent_links.dropna(subset="parent")
        .groupBy("parent")
        .agg(F.min("number").alias("number"))
    )
    positions = materialize_to_parquet(
        parent_links.select("number")
        .join(first_replies, "number", "left")
        .selectExpr(
            "number",
            "coalesce(parent, number) AS thread_id",
            "bigint(parent IS NOT NULL) AS position",
            "parent IS NULL AS is_final",
        )
    )
    while not positions.filter("NOT is_final").isEmpty():
        ancestors = positions.selectExpr(
            "number AS thread_id", "struct(thread_id, position, is_final) AS ahead"
        )
        updated = positions.filter("NOT is_final").join(ancestors, "thread_id")
        updated = updated.selectExpr(
            "number", "ahead.thread_id", "position + ahead.position", "ahead.is_final"
        )
        positions = materialize_to_parquet(positions.filter("is_final").union(updated))
    return positions.drop("is_final")


def _format_chatml(message: Column) -> Column:
    """Format a message as ChatML, escaping embedded markers so that it cannot inject extra messages."""
    content = F.replace(
        F.concat_ws("\n", message.role, message.text), F.lit("<|im_"), F.lit("<| im_")
    )
    return F.concat(F.lit("<|im_start|>"), content, F.lit("<|im_end|>\n"))
