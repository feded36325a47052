"""Detect and mask credentials in text using only built-in Spark functions.

A credential has up to three parts: an identifier, a secret and the endpoint they grant access to. Strong matches are
always reported. Weak matches, such as a user name, a short password or a host, are common in ordinary text, so they
are reported only if a complementary part is within ``reach`` characters in the same scope. Scopes are delimited by
blank lines and ``[section]`` headings.
"""

import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count_if,
    explode,
    floor,
    inline,
    isnotnull,
    length,
    lit,
    make_valid_utf8,
    octet_length,
    posexplode,
    regexp_extract_all,
    regexp_like,
    sequence,
    size,
    split,
    struct,
    substr,
    transform,
    when,
    xxhash64,
)

from quotemill.session import checkpointed

IDENTIFIER = "identifier"
SECRET = "secret"
ENDPOINT = "endpoint"
MASK = "[REDACTED]"


@dataclass(frozen=True)
class Rule:
    """Detection rule for one kind of credential part.

    A rule yields the leftmost non-overlapping matches of ``pattern``, excluding those that fail the ``confirm`` regex.
    ``hint`` is a cheap prefilter used to skip the regex. It must be true for every text that contains a match.
    """

    kind: str
    role: str
    pattern: str
    confirm: str = ""
    hint: Callable[[Column], Column] = isnotnull
    weak: bool = False


def _has_separator(text: Column) -> Column:
    return text.contains(":") | text.contains("=")


def _has_long_run(text: Column) -> Column:
    """Check for 20 consecutive non-space characters. The regex skips to the last space of each 20-character window."""
    return text.rlike(r"(?s)\A(?:.{0,19}\x20)*+.{20}")


_ASSIGNMENT_PATTERN = r"""["']?\x20*[:=]\x20*["']?"""

STRONG_RULES = (
    Rule(
        "assign",
        SECRET,
        rf"(?i)(password|passwd|secret|token|api_?key){_ASSIGNMENT_PATTERN}([A-Za-z0-9+/_.=-]+)",
        confirm=r"""^[^:=]*[:=]\x20*+["']?+.{6}""",
        hint=_has_separator,
    ),
    Rule("access", IDENTIFIER, r"AKIA[A-Z0-9]{16,}", hint=_has_long_run),
    Rule("hex", SECRET, r"[0-9a-f]{24,}", hint=_has_long_run),
)

WEAK_RULES = (
    Rule(
        "login",
        IDENTIFIER,
        rf"(?i)(?<![a-z])(user(_?name)?|login|uid|account|(client|app|account|key)_?id){_ASSIGNMENT_PATTERN}[\w.@-]{{2,}}",
        hint=_has_separator,
        weak=True,
    ),
    Rule(
        "passphrase",
        SECRET,
        rf"""(?i)(?<![a-z])(pass(word|wd|phrase)?|pwd|pin|secret|token|key){_ASSIGNMENT_PATTERN}[^\s"',;\[][^\s"',;]{{2,}}""",
        hint=_has_separator,
        weak=True,
    ),
    Rule(
        "opaque",
        SECRET,
        r"""(?<![^\s"',:(])[A-Za-z0-9][\w+/-]{19,}={0,2}""",
        confirm=r"^(?=.*[a-z])(?=.*[A-Z])(?=.*[0-9])",
        hint=_has_long_run,
        weak=True,
    ),
    Rule(
        "userinfo",
        SECRET,
        r"(?<=://)[^\s/:@]++:[^\s/@]++(?=@)",
        hint=_has_separator,
        weak=True,
    ),
    Rule(
        "url",
        ENDPOINT,
        r"(?i)[a-z][a-z0-9+]{1,15}://([^\s/@]++@)?[\w.-]*\w(:\d+)?",
        hint=_has_separator,
        weak=True,
    ),
    Rule(
        "host",
        ENDPOINT,
        rf"(?i)(?<![a-z])(host(name)?|server|endpoint){_ASSIGNMENT_PATTERN}[\w.-]++(?!://)(:\d+)?",
        hint=_has_separator,
        weak=True,
    ),
)

RULES = STRONG_RULES + WEAK_RULES

_SCOPE_BREAK = Rule(
    "scope break", "", r"\n[\x20\t\r]*+(?=\n|\[[^\]\n]*+\][\x20\t\r]*+\n)"
)


def document_key() -> Column:
    """Build a key from the id and a text hash, so rows with null or duplicate ids keep their own spans."""
    return struct("doc_id", xxhash64("text").alias("text_hash"))


def _may_contain_credential(rules: Sequence[Rule]) -> Column:
    """Build a prefilter for texts with a strong match or a candidate secret. No other text can produce a span."""
    text, matches_by_hint = col("text"), {}
    for rule in rules:
        if not rule.weak or rule.role == SECRET:
            matches_by_hint[rule.hint] = matches_by_hint.get(
                rule.hint, lit(False)
            ) | text.rlike(rule.pattern)
    return coalesce(
        reduce(
            operator.or_,
            [hint(text) & matches for hint, matches in matches_by_hint.items()],
        ),
        lit(False),
    )


def _matches(docs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return every match with its offsets, computed as a running sum of gap and match lengths per document and rule."""
    text = col("text")
    rule_matches = [
        struct(
            lit(rule.kind).alias("kind"),
            lit(rule.role).alias("role"),
            lit(rule.weak).alias("weak"),
            lit(rule.confirm).alias("confirm"),
            arrays_zip(
                split(text, rule.pattern).alias("gap"),
                regexp_extract_all(text, lit(rule.pattern), 0).alias("match"),
            ).alias("pieces"),
        )
        for rule in rules
    ]
    segments = (
        docs.select(
            document_key().alias("document"), make_valid_utf8(text).alias("text")
        )
        .select("document", inline(array(*rule_matches)))
        .select(
            "document",
            "kind",
            "role",
            "weak",
            "confirm",
            posexplode("pieces").alias("number", "piece"),
        )
        .filter(col("piece.match").isNotNull())
    )
    gap = col("piece.gap")
    match = col("piece.match")
    segment_lengths = segments.withColumns(
        {
            "confirmed": regexp_like(match, "confirm"),
            "chars": length(match),
            "bytes": octet_length(match),
            "char_step": length(gap) + length(match),
            "byte_step": octet_length(gap) + octet_length(match),
        }
    ).drop("piece", "confirm")
    rule_window = Window.partitionBy("document", "kind").orderBy("number")
    return (
        segment_lengths.repartition("document")
        .distinct()
        .withColumns(
            {
                "end": F.sum("char_step").over(rule_window),
                "byte_end": F.sum("byte_step").over(rule_window),
            }
        )
        .withColumns(
            {
                "start": col("end") - col("chars"),
                "byte_start": col("byte_end") - col("bytes"),
            }
        )
        .filter("confirmed")
        .select(
            "document", "kind", "role", "weak", "start", "end", "byte_start", "byte_end"
        )
    )


def _find_matches(docs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return matches with their scope index, dropping weak matches that are contained in a strong match."""
    doc_window = Window.partitionBy("document").orderBy("start")
    is_break = col("kind") == _SCOPE_BREAK.kind
    max_strong_end = F.max(
        when(~col("weak") & ~is_break, col("end")).otherwise(0)
    ).over(doc_window)
    return (
        _matches(docs, [*rules, _SCOPE_BREAK])
        .withColumns(
            {
                "scope": count_if(is_break).over(doc_window),
                "covered": max_strong_end >= col("end"),
            }
        )
        .filter(~is_break & ~(col("weak") & col("covered")))
        .drop("covered")
    )


def _with_linked_roles(matches: DataFrame, reach: int) -> DataFrame:
    """Add ``linked_to``, the complementary roles matched within ``reach`` characters in the same scope.

    The range join is implemented as an equi-join on bins of width ``reach``. The matches of each role in a bin are
    first aggregated to their bounding interval, which gives the same result because no gap within a bin exceeds
    ``reach``. Each match therefore joins to only a few intervals, regardless of how dense the candidates are.
    """

    def explode_bins(lower: Column, upper: Column) -> Column:
        return explode(sequence(floor(lower / reach), floor(upper / reach)))

    start, end = col("start"), col("end")
    role_bounds = (
        matches.withColumn("cell", explode_bins(start, end))
        .groupBy("document", "scope", "cell", col("role").alias("other_role"))
        .agg(F.min(start).alias("other_start"), F.max(end).alias("other_end"))
    )
    is_near = (col("other_start") <= end + reach) & (col("other_end") >= start - reach)
    is_complementary = (col("role") == SECRET) != (col("other_role") == SECRET)
    return (
        matches.withColumn("cell", explode_bins(start - reach, end + reach))
        .join(role_bounds, ["document", "scope", "cell"])
        .groupBy(*matches.columns)
        .agg(
            array_sort(
                collect_set(when(is_near & is_complementary, col("other_role")))
            ).alias("linked_to")
        )
    )


def _find_spans(
    candidate_docs: DataFrame, rules: Sequence[Rule], reach: int
) -> DataFrame:
    linked = _with_linked_roles(
        checkpointed(_find_matches(candidate_docs, rules)), reach
    )
    return linked.filter(~col("weak") | (size("linked_to") > 0))


def find_credentials(
    docs: DataFrame, rules: Sequence[Rule] = RULES, reach: int = 200
) -> DataFrame:
    """Return one row per credential span in the full ``text`` of ``docs``. Only offsets are shuffled, never text.

    Columns: ``doc_id``, ``document`` (see :func:`document_key`), ``kind``, ``role``, ``weak``, ``start`` and ``end``
    in code points, ``byte_start`` and ``byte_end`` in UTF-8 (ends exclusive), ``scope`` and ``linked_to``.

    Null texts, empty texts and empty input produce no spans. Spans of different kinds may overlap or share a start
    offset. Null ids are treated like any other id, duplicate rows are reported once, and other columns are ignored.
    """
    candidate_docs = docs.select("doc_id", "text").filter(
        _may_contain_credential(rules)
    )
    return _find_spans(candidate_docs, rules, reach).select("document.doc_id", "*")


def _get_unmasked_ranges(spans: DataFrame) -> DataFrame:
    """Return, per document, the byte range before each group of overlapping spans and the last group's end offset."""
    preceding_window = (
        Window.partitionBy("document")
        .orderBy("byte_start", "kind")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    gap_start = col("since")
    gap_end = col("byte_start")
    unmasked_range = when(
        gap_end >= gap_start, struct(gap_start, (gap_end - gap_start).alias("size"))
    )
    return (
        spans.withColumn(
            "since", coalesce(F.max("byte_end").over(preceding_window), lit(0))
        )
        .groupBy("document")
        .agg(
            array_sort(collect_list(unmasked_range)).alias("stretches"),
            F.max("byte_end").alias("rest"),
        )
    )


def mask_credentials(
    docs: DataFrame, rules: Sequence[Rule] = RULES, reach: int = 200, mask: str = MASK
) -> DataFrame:
    """Replace each group of overlapping spans in ``text`` with ``mask``, keeping all rows and columns of ``docs``.

    Texts without a span, including nulls, are returned unchanged, and duplicate rows are preserved. Only rows that may
    contain a credential are shuffled.
    """

    def apply_mask(encoded: Column) -> Column:
        unmasked_parts = transform(
            "stretches",
            lambda part: substr(encoded, part.since + 1, part["size"]).cast("string"),
        )
        return concat_ws(
            mask, unmasked_parts, substr(encoded, col("rest") + 1).cast("string")
        )

    candidate_docs = checkpointed(docs.filter(_may_contain_credential(rules)))
    # Passing the text as a lambda argument encodes it once per row, and slicing bytes avoids a rescan for each span.
    masked_text = transform(
        array(make_valid_utf8("row.text").cast("binary")), apply_mask
    )[0]
    text = when(col("rest").isNull(), col("row.text")).otherwise(masked_text)
    masked_docs = (
        candidate_docs.select(
            document_key().alias("document"), struct("*").alias("row")
        )
        .join(
            _get_unmasked_ranges(_find_spans(candidate_docs, rules, reach)),
            "document",
            "left",
        )
        .select(col("row").withField("text", text).alias("row"))
        .select("row.*")
    )
    return docs.filter(~_may_contain_credential(rules)).union(masked_docs)
