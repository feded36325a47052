"""Extract the main text of web pages by diffing each against its partner, the page on its host with the nearest URL.

Pages with similar paths share a template. Their lines are aligned by longest common subsequence (LCS), and the shared
lines are removed as boilerplate. Diffing alone has two failure modes: rotating menus and adverts are not shared, and
two articles may quote the same passage. The diff is therefore checked against the markup, and a line marked up as
article content is removed only if it appears in nearly all of the host's distinct articles.

When pages are sorted by host and path, the path with the longest common prefix is adjacent. Blank pages are excluded
from this ordering and duplicates appear once, since neither adds information about the template. Pages are parsed
once; partners and host templates are computed from line hashes and joined back to the text.
"""

import math
from collections import Counter
from collections.abc import Hashable, Iterable, Iterator, Sequence
from functools import reduce
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_join,
    array_position,
    arrays_zip,
    arrow_udf,
    base64,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count_distinct,
    explode,
    isnull,
    length,
    lit,
    lower,
    lpad,
    make_valid_utf8,
    min_by,
    regexp_extract,
    sequence,
    size,
    struct,
    transform,
    unbase64,
    unhex,
    zip_with,
)
from pyspark.sql.pandas.types import from_arrow_schema

from quotemill.llm.batches import split_batches
from quotemill.llm.markup import BODY, FURNITURE, HEADLINE, UNMARKED, parse_page
from quotemill.llm.ordering import with_row_index, with_exclusive_prefix_sum
from quotemill.operators.groups import semi_join, broadcast_if_small, lookup_join
from quotemill.session import checkpointed, scratch_path, shuffle_parallelism

# Fraction of a host's articles that must contain a line for it to count as template. Some, e.g. older ones, may not.
_TEMPLATE_SHARE = 0.9
# With fewer articles than this, all of them may share a line by coincidence.
_MIN_ARTICLES = 4
_PAGES_PER_BATCH = 256
_SEPARATOR = "\x01"
_URL_PATTERN = r"(?s)^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:(?=//))?(?://)?(?:[^/?#@]*@)?([^/?#]*)([^?#]*)(.*)"

_PARSED_SCHEMA = pa.schema(
    {
        "address": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "page": pa.int64(),
        "host": pa.string(),
        "content": pa.int64(),
        "headline": pa.int64(),
        "lines": pa.list_(pa.string()),
        "slots": pa.list_(pa.int64()),
        "zones": pa.list_(pa.int8()),
        "hashes": pa.list_(pa.int64()),
        "sizes": pa.list_(pa.int32()),
    }
)
_EXTRACTED_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "text": pa.string(),
        "partner_id": pa.int64(),
        "n_shared": pa.int64(),
    }
)


class _Page(NamedTuple):
    """A parsed page, with the line hashes of its partner and of its host's template, packed as 8 bytes each."""

    page_id: int | None
    url: str | None
    lines: list[str]
    slots: list[int]
    zones: list[int]
    hashes: list[int]
    partner_id: int | None
    partner_lines: bytes | None
    template: bytes | None
    articles_on_host: int | None


def _lcs_prefix_lengths(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the LCS length of ``left`` and each prefix of ``right``."""
    lengths = np.zeros(len(right) + 1, dtype=np.int32)
    for value in left:
        lengths[1:] = np.maximum.accumulate(
            np.maximum(lengths[1:], lengths[:-1] + (right == value))
        )
    return lengths


def _lcs_mask(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return a mask of the elements of ``left`` in an LCS with ``right``, using linear space (Hirschberg, 1975)."""
    min_length = min(len(left), len(right))
    if np.array_equal(left[:min_length], right[:min_length]):
        return np.arange(len(left)) < min_length
    if len(left) == 1:
        return np.isin(left, right)
    head, tail = np.array_split(left, 2)
    split = np.argmax(
        _lcs_prefix_lengths(head, right)
        + _lcs_prefix_lengths(tail[::-1], right[::-1])[::-1]
    )
    return np.concatenate(
        [_lcs_mask(head, right[:split]), _lcs_mask(tail, right[split:])]
    )


def find_shared_lines(
    lines: Sequence[Hashable], other_lines: Sequence[Hashable]
) -> np.ndarray:
    """Return a mask of the ``lines`` that are in a longest common subsequence with ``other_lines``."""
    id_by_line = {
        line: line_id for line_id, line in enumerate(set(lines) & set(other_lines))
    }
    line_ids, other_ids = (
        np.array([id_by_line.get(line, -1) for line in side], int)
        for side in (lines, other_lines)
    )
    shared_mask = line_ids >= 0
    shared_mask[shared_mask] = _lcs_mask(
        line_ids[shared_mask], other_ids[other_ids >= 0]
    )
    return shared_mask


def _hash_texts(*texts: str) -> int:
    return xxhash.xxh3_64_intdigest("\n".join(texts).encode()) - (1 << 63)


def _parse_page_row(
    address: str,
    page_id: int | None,
    url: str | None,
    html: str | None,
    trust_markup: bool,
) -> tuple:
    """Parse a page into a ``_PARSED_SCHEMA`` row. Boilerplate (``FURNITURE``) lines keep their hash but not their text.

    Duplicate pages have the same ``content`` hash regardless of title. It is null if the page has no host or no text
    other than boilerplate.
    """
    headline, lines = parse_page(html)
    host = address.partition(_SEPARATOR)[0]
    zones = [line.zone if trust_markup else UNMARKED for line in lines]
    texts = [
        line.text if zone != FURNITURE else ""
        for line, zone in zip(lines, zones, strict=True)
    ]
    content_lines = {
        text
        for text, line in zip(texts, lines, strict=True)
        if text and line.tag != "h1"
    } or set(texts) - {""}
    content_hash = (
        _hash_texts(*sorted(content_lines)) if host and content_lines else None
    )
    page_hash = _hash_texts(address, html or "")
    line_columns = (
        texts,
        [line.slot for line in lines],
        zones,
        [_hash_texts(line.text) for line in lines],
        list(map(len, texts)),
    )
    return (
        address,
        page_id,
        url,
        page_hash,
        host,
        content_hash,
        _hash_texts(headline) if headline else None,
        *line_columns,
    )


def _pack_hashes(hashes: Column) -> Column:
    """Pack hashes into a base64 string, so the table's size can be measured when deciding whether to broadcast it."""
    return base64(
        unhex(
            array_join(
                transform(hashes, lambda line_hash: lpad(F.hex(line_hash), 16, "0")), ""
            )
        )
    )


def _unpack_hashes(packed: bytes | None) -> list[int]:
    return np.frombuffer(packed or b"", ">i8").tolist()


def _deduplicate_pages(parsed: DataFrame) -> DataFrame:
    """Keep the first page by address for each host and content hash, and add its ``position`` in address order."""
    first_page = F.min(struct("address", "page", "headline")).alias("first")
    groups = parsed.dropna(subset="content").groupBy("host", "content").agg(first_page)
    return with_row_index(
        groups.select("host", "content", "first.*"), ["address", "content"], "position"
    )


def _with_parsed_columns(
    pages: DataFrame, parsed: DataFrame, *columns: str
) -> DataFrame:
    """Join ``columns`` from ``parsed`` on ``host`` and ``page``. Duplicate crawl rows produce duplicate output rows."""
    return parsed.select("host", "page", *columns).join(
        broadcast_if_small(pages), ["host", "page"]
    )


def _find_duplicate_headline_pages(pages: DataFrame, parsed: DataFrame) -> DataFrame:
    """Return the lines of pages that share a headline on their host. Only these can be versions of the same article."""
    keys = ["host", "headline"]
    duplicate_headlines = checkpointed(
        pages.dropna(subset="headline").groupBy(*keys).count().where(col("count") > 1)
    )
    candidates = semi_join(
        pages.select(*keys, "page", "position"), duplicate_headlines, keys
    )
    with_sizes = _with_parsed_columns(candidates, parsed, "hashes", "sizes")
    lines = F.filter(arrays_zip("hashes", "sizes"), lambda line: line["sizes"] > 0)
    return checkpointed(
        with_sizes.select(*keys, "position", lines.alias("lines")).dropDuplicates(
            ["position"]
        )
    )


def _is_near_duplicate(*pages: Iterable[dict]) -> bool:
    left, right = ({line["hashes"]: line["sizes"] for line in page} for page in pages)
    return sum(
        left[line_hash] for line_hash in left.keys() & right.keys()
    ) >= 0.8 * max(sum(left.values()), sum(right.values()))


def _find_version_pairs(pairs: DataFrame, version_candidates: DataFrame) -> DataFrame:
    """The pairs of ``position`` and ``other`` that carry the same article: an equal headline and most of the text."""

    @arrow_udf("boolean")
    def is_near_duplicate_udf(left: pa.Array, right: pa.Array) -> pa.Array:
        return pa.array(
            [
                _is_near_duplicate(a.as_py(), b.as_py())
                for a, b in zip(left, right, strict=True)
            ],
            pa.bool_(),
        )

    other_pages = version_candidates.withColumnsRenamed(
        {"position": "other", "lines": "other_lines"}
    )
    joined = (
        pairs.select("position", "other")
        .join(version_candidates, "position")
        .join(other_pages, ["other", "host", "headline"])
    )
    return joined.where(is_near_duplicate_udf("lines", "other_lines")).select(
        "position", "other"
    )


def _with_article_ids(pages: DataFrame, version_candidates: DataFrame) -> DataFrame:
    """Add a sequential ``article`` id. Any number of consecutive versions of an article share the same id."""
    adjacent_versions = _find_version_pairs(
        version_candidates.select("position", (col("position") + 1).alias("other")),
        version_candidates,
    )
    flagged = pages.join(adjacent_versions, "position", "left").withColumn(
        "is_last", isnull("other").cast("long")
    )
    return with_exclusive_prefix_sum(
        checkpointed(flagged), ["position"], "is_last", "article"
    ).drop("other", "is_last")


def _find_neighbouring_articles(
    pages: DataFrame, version_candidates: DataFrame
) -> DataFrame:
    """Find the nearest page of a different article on the same host, before and after each page, at any distance.

    This is nearly always the adjacent article. If that is another version of the page, the search range doubles on
    each iteration until a match is found or the host has no more articles.
    """
    side, distance = col("side"), col("distance")
    page_sides = pages.withColumn("side", explode(lit([-1, 1])))
    other_page = struct(
        col("position").alias("other"), col("address").alias("other_address"), "page"
    )
    boundary_pages = page_sides.groupBy("host", "side", col("article").alias("target"))
    boundary_pages = boundary_pages.agg(
        min_by(other_page, side * col("position")).alias("edge")
    )
    boundary_pages = boundary_pages.select("host", "side", "target", "edge.*")
    pending = page_sides.select(
        "host", "content", "address", "position", "article", "side"
    )
    results = []
    min_distance = 1
    while not results or not pending.isEmpty():
        probes = pending.withColumn(
            "distance", explode(sequence(lit(min_distance), lit(2 * min_distance - 1)))
        )
        probes = probes.withColumn("target", col("article") + side * distance)
        neighbours = lookup_join(
            probes, boundary_pages, ["host", "side", "target"], ["position"]
        ).dropna(subset="other")
        version_pairs = checkpointed(
            _find_version_pairs(neighbours, version_candidates)
        )
        if version_pairs.isEmpty():
            results.append(neighbours)
            break
        results.append(
            neighbours.join(version_pairs, ["position", "other"], "left_anti")
        )
        rejected = (
            neighbours.join(version_pairs, ["position", "other"])
            .select(*pending.columns)
            .distinct()
        )
        pending = checkpointed(
            rejected.join(results[-1], ["position", "side"], "left_anti")
        )
        min_distance = 2 * min_distance
    return reduce(DataFrame.unionByName, results)


def _find_partner_pages(
    pages: DataFrame, version_candidates: DataFrame, parsed: DataFrame
) -> DataFrame:
    """For each ``host`` and ``content``, find the page of a different article with the longest common path prefix."""
    char_matches = zip_with(
        F.split("address", ""),
        F.split("other_address", ""),
        lambda left, right: left.eqNullSafe(right),
    )
    first_mismatch = array_position(array_append(char_matches, False), False)
    nearest_page = min_by("page", struct(-first_mismatch, "distance", "side")).alias(
        "page"
    )
    partners = checkpointed(
        _find_neighbouring_articles(pages, version_candidates)
        .groupBy("host", "content")
        .agg(nearest_page)
    )
    partner_lines = semi_join(parsed, partners, ["host", "page"]).select(
        "host",
        "page",
        col("page_id").alias("partner_id"),
        _pack_hashes(col("hashes")).alias("partner_lines"),
    )
    return lookup_join(
        partners, partner_lines.distinct(), ["host", "page"], ["content"]
    ).drop("page")


def _find_host_templates(pages: DataFrame, parsed: DataFrame) -> DataFrame:
    """Return, per ``host``, the number of distinct marked-up articles and the lines found in nearly all of them."""
    article_hashes = F.filter(
        "hashes", lambda _, index: col("zones")[index].isin(BODY, HEADLINE)
    )
    articles = _with_parsed_columns(
        pages.select("host", "page", "article"), parsed, "hashes", "zones"
    )
    articles = articles.select("host", "article", article_hashes.alias("lines")).where(
        size("lines") > 0
    )
    host_totals = articles.groupBy("host").agg(
        count_distinct("article").alias("articles_on_host")
    )
    lines = articles.select("host", "article", explode("lines").alias("line"))
    line_counts = lines.groupBy("host", "line").agg(
        count_distinct("article").alias("holders")
    )
    line_stats = lookup_join(
        checkpointed(line_counts.where(col("holders") > 1)),
        host_totals,
        ["host"],
        ["line"],
    )
    template_lines = line_stats.where(
        col("holders") / col("articles_on_host") >= _TEMPLATE_SHARE
    )
    return template_lines.groupBy("host", "articles_on_host").agg(
        _pack_hashes(collect_list("line")).alias("template")
    )


def _remove_boilerplate(page: _Page, shared_mask: Sequence[bool]) -> str:
    """Remove marked-up boilerplate, host template lines inside the marked-up article, and shared lines elsewhere.

    If the host has too few articles to identify its template reliably, a possible quotation is kept even when every
    article contains it. That covers the headline and any line in a prose slot: a slot with body text not shared with
    the partner or, if there is none, the slot with the most body text.
    """
    template_hashes = set(_unpack_hashes(page.template))
    body_chars_by_slot = Counter()
    lines = list(
        zip(page.lines, page.hashes, page.slots, page.zones, shared_mask, strict=True)
    )
    for text, _, slot, zone, _ in lines:
        body_chars_by_slot[slot] += len(text) * (zone == BODY)
    prose_slots = {
        slot for _, _, slot, zone, is_shared in lines if zone == BODY and not is_shared
    }
    prose_slots = prose_slots or {slot for slot, _ in body_chars_by_slot.most_common(1)}

    def should_keep(line_hash: int, slot: int, zone: int, is_shared: bool) -> bool:
        if zone not in (BODY, HEADLINE):
            return zone != FURNITURE and not is_shared
        may_be_quote = zone == HEADLINE or slot in prose_slots
        return line_hash not in template_hashes or (
            may_be_quote and page.articles_on_host < _MIN_ARTICLES
        )

    return "\n\n".join(text for text, *line in lines if should_keep(*line))


def _extract_page_row(page: _Page) -> tuple:
    shared_mask = find_shared_lines(
        page.hashes, _unpack_hashes(page.partner_lines)
    ).tolist()
    return (
        page.page_id,
        page.url,
        _remove_boilerplate(page, shared_mask),
        page.partner_id,
        sum(shared_mask),
    )


def _rows_to_batches(
    rows: Iterator[tuple], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    while chunk := list(islice(rows, _PAGES_PER_BATCH)):
        yield pa.record_batch(
            [list(column) for column in zip(*chunk, strict=True)], schema=schema
        )


def _batches_to_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in split_batches(batches, _PAGES_PER_BATCH):
        yield from zip(*(column.to_pylist() for column in batch.columns), strict=True)


def _page_sort_key() -> Column:
    """Build a key that sorts pages by host, path, the rest of the URL and id."""
    host, path, suffix = (
        regexp_extract(coalesce("url", lit("")), _URL_PATTERN, group)
        for group in (1, 2, 3)
    )
    return concat_ws(
        _SEPARATOR, lower(host), path, suffix, col("page_id").cast("string")
    )


def extract_main_text(
    pages: DataFrame, trust_markup: bool = True, pages_per_task: int = 32_768
) -> DataFrame:
    """Extract the article from each page's full ``html``, as text blocks in page order separated by blank lines.

    Columns: ``page_id``, ``url``, ``text``, ``n_chars``, ``partner_id`` (the page it was diffed against) and
    ``n_shared`` (the number of lines aligned with that page). Ties between partners go to the earlier page, and
    duplicates on a host use the partner of the first duplicate. If ``trust_markup`` is false, exactly the shared lines
    are removed. A crawl too large for the session's shuffle partitions is repartitioned to one task per
    ``pages_per_task`` pages, which does not affect the result. Parsed pages are written to the shared scratch directory.

    A page has no partner if it has no host, has no text, or its host contains only duplicates of it; in that case only
    marked-up boilerplate is removed. Null or empty HTML yields empty text, and malformed markup is parsed on a
    best-effort basis. Each input row yields one output row, including null ids and duplicates, so empty input yields
    empty output. Other columns are ignored.
    """
    spark = pages.sparkSession
    pages = pages.select(
        "page_id", *[make_valid_utf8(name).alias(name) for name in ("url", "html")]
    )
    keyed_pages = pages.select(
        _page_sort_key().alias("address"), col("page_id").cast("long"), "url", "html"
    )

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _rows_to_batches(
            (_parse_page_row(*row, trust_markup) for row in _batches_to_rows(batches)),
            _PARSED_SCHEMA,
        )

    def extract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _rows_to_batches(
            (_extract_page_row(_Page(*row)) for row in _batches_to_rows(batches)),
            _EXTRACTED_SCHEMA,
        )

    # Write to Parquet so that steps needing only the hashes can skip the text through column pruning.
    path = scratch_path(spark, "pages")
    schema = from_arrow_schema(_PARSED_SCHEMA)
    keyed_pages.mapInArrow(parse_batches, schema).write.parquet(
        path, compression="zstd"
    )
    parsed = spark.read.schema(schema).parquet(path)

    unique_pages = _deduplicate_pages(parsed)
    version_candidates = _find_duplicate_headline_pages(unique_pages, parsed)
    unique_pages = _with_article_ids(unique_pages, version_candidates)
    boilerplate_lookup = lookup_join(
        _find_partner_pages(unique_pages, version_candidates, parsed),
        _find_host_templates(unique_pages, parsed),
        ["host"],
        ["content"],
    )
    paired = lookup_join(parsed, boilerplate_lookup, ["host", "content"], ["page"])
    paired = paired.withColumns(
        {name: unbase64(name) for name in ("partner_lines", "template")}
    )
    if (num_tasks := math.ceil(parsed.count() / pages_per_task)) > shuffle_parallelism(
        spark
    ):
        paired = paired.repartition(num_tasks)
    return (
        paired.select(*_Page._fields)
        .mapInArrow(extract_batches, from_arrow_schema(_EXTRACTED_SCHEMA))
        .select(
            "page_id",
            "url",
            "text",
            length("text").cast("long").alias("n_chars"),
            "partner_id",
            "n_shared",
        )
    )
