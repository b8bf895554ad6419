"""Extract the main text of web pages by diffing each against the page with the nearest URL.

Pages that are adjacent in URL order on a host share a template. Their lines are aligned by longest
common subsequence (LCS), and the shared lines are removed as template content. This needs no
site-specific rules, but has two failure modes, which are corrected using markup where possible:

* Adverts, teasers and reader comments differ between pages. They are removed if they are marked up
  as boilerplate or fall outside the page's article region.
* Two articles can share a paragraph. Shared prose is kept if it is inside an article region.

Only line hashes are sorted and compared, once per distinct page. The text itself is shuffled once,
in compressed form.
"""

from collections.abc import Sequence
from itertools import repeat
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    array_size,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    isnotnull,
    lit,
    min_by,
    octet_length,
    pmod,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_type
from xxhash import xxh64_intdigest

from tickvault.llm.columns import content_hash
from tickvault.llm.html_lines import Line, Region, extract_text_lines
from tickvault.llm.tasks import map_texts, strings
from tickvault.llm.urls import extract_host, extract_path
from tickvault.scaling.keyed import join_lookup, prune_to_batch
from tickvault.scaling.scratch import materialize, materialize_with_metrics
from tickvault.scaling.timeline import Timeline, lead_value, last_before, lag_value
from tickvault.session import get_shuffle_partitions

# A neighbour sharing this fraction of a page's candidate text is a near-duplicate and cannot isolate the template.
NEAR_DUPLICATE_THRESHOLD = 0.9

_PROSE_TAGS = frozenset(
    "article blockquote caption dd dt figcaption h1 h2 h3 h4 h5 h6 li p pre td th".split()
)
# An outline has one entry per line: its hash, and its length if it is a main text candidate (otherwise 0).
_OUTLINE_DTYPE = np.dtype([("hash", "<u8"), ("size", "<u4")])
# Prefix flags on packed lines, indicating whether differencing may remove the line.
_PROTECTED, _OPEN = "+", "?"
_PARSED_PAGE_TYPE = pa.struct([("outline", pa.binary()), ("lines", pa.binary())])
_TEMPLATE_MATCH_TYPE = pa.struct(
    [("place", pa.int32()), ("shared", pa.list_(pa.bool_()))]
)
_URL_ORDER = ("path", "key")
_MIN_SLICE_PAGES = 64
# Maximum number of tasks across which a page's duplicates are joined to their shared-line mask.
_MAX_SALTS = 1 << 16


def _lcs_lengths(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the LCS length of ``left`` with each prefix of ``right``."""
    row = np.zeros(len(right) + 1, np.int32)
    for item in left:
        row[1:] = np.maximum.accumulate(np.maximum(row[1:], row[:-1] + (right == item)))
    return row


def lcs_mask(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return a mask of the items of ``left`` in an LCS with ``right``, using linear memory (Hirschberg, 1975)."""
    common = set(left.tolist()).intersection(right.tolist())
    left_mask, right_mask = (
        np.array([item in common for item in side.tolist()], bool)
        for side in (left, right)
    )
    left, right = left[left_mask], right[right_mask]
    if len(left) > 1 and not np.array_equal(left, right):
        head = left[: len(left) // 2]
        tail = left[len(left) // 2 :]
        split_index = np.argmax(
            _lcs_lengths(head, right) + _lcs_lengths(tail[::-1], right[::-1])[::-1]
        )
        left_mask[left_mask] = np.concatenate(
            [lcs_mask(head, right[:split_index]), lcs_mask(tail, right[split_index:])]
        )
    return left_mask


def _main_content_mask(lines: Sequence[Line]) -> list[bool]:
    """Flag lines in the most specific region with enough text, so a teaser is not mistaken for the article."""
    region_sizes = [0] * len(Region)
    for line in lines:
        region_sizes[line.region] += 0 if line.is_link else len(line.text)
    size_threshold = sum(region_sizes[: Region.FURNITURE]) / 10
    has_headline = any(
        line.tag == "h1" and line.region == Region.ARTICLE for line in lines
    )
    if has_headline or region_sizes[Region.ARTICLE] > size_threshold:
        min_region = Region.ARTICLE
    else:
        min_region = (
            Region.MAIN
            if region_sizes[Region.MAIN] + region_sizes[Region.ARTICLE] > size_threshold
            else Region.UNMARKED
        )
    return [
        min_region <= line.region < Region.FURNITURE
        and (line.region > 0 or not line.is_link)
        for line in lines
    ]


def _hash_lines(lines: Sequence[Line], candidate_mask: Sequence[bool]) -> bytes:
    sizes = [
        len(line.text) * is_candidate
        for line, is_candidate in zip(lines, candidate_mask)
    ]
    hashes = [xxh64_intdigest(f"{line.tag}>{line.text}".encode()) for line in lines]
    return np.array(list(zip(hashes, sizes)), _OUTLINE_DTYPE).tobytes()


def _build_outline(page: str) -> bytes:
    lines = extract_text_lines(page)
    return _hash_lines(lines, _main_content_mask(lines))


def _build_outline_and_lines(page: str) -> tuple[bytes, bytes]:
    """Return a page's outline and compressed lines, blanking lines that are not main text candidates."""

    def add_prefix(line: Line) -> str:
        return (
            _PROTECTED
            if line.region != Region.UNMARKED and line.tag in _PROSE_TAGS
            else _OPEN
        ) + line.text

    lines = extract_text_lines(page)
    candidate_mask = _main_content_mask(lines)
    prefixed_lines = (
        add_prefix(line) if is_candidate else ""
        for line, is_candidate in zip(lines, candidate_mask)
    )
    return _hash_lines(lines, candidate_mask), zstandard.compress(
        "\n".join(prefixed_lines).encode()
    )


def _remove_template_lines(packed: bytes, shared: np.ndarray | None) -> str:
    lines = zip(
        zstandard.decompress(packed).decode().split("\n"),
        repeat(False) if shared is None else shared,
    )
    return " ".join(
        line[1:]
        for line, is_shared in lines
        if line and not (is_shared and line[0] == _OPEN)
    )


def _assemble_main_texts(packed: pa.Array, shared: pa.Array) -> pa.Array:
    return pa.array(
        map(_remove_template_lines, strings(packed), strings(shared)), pa.string()
    )


def _match_template(
    own: tuple[str, bytes], *others: tuple[str, bytes]
) -> tuple[int | None, np.ndarray | None]:
    """Return the index in ``others`` of the nearest page that is not a near-duplicate, and the shared-line mask."""
    own_outline = np.frombuffer(own[1], _OUTLINE_DTYPE)
    candidates = [
        (-len(commonprefix([own[0], path])), index)
        for index, (path, outline) in enumerate(others)
        if outline
    ]
    for _, index in sorted(candidates):
        shared = lcs_mask(
            own_outline["hash"], np.frombuffer(others[index][1], _OUTLINE_DTYPE)["hash"]
        )
        if (
            own_outline["size"][shared].sum()
            < NEAR_DUPLICATE_THRESHOLD * own_outline["size"].sum()
        ):
            return index, shared
    return None, None


def _match_template_column(own: Column | str, *others: str) -> Column:
    """Apply :func:`_match_template` to struct columns of ``path`` and ``outline``."""

    def match_batch(*columns: pa.Array) -> pa.Array:
        return pa.array(
            map(
                _match_template,
                *[zip(*map(strings, column.flatten())) for column in columns],
            ),
            _TEMPLATE_MATCH_TYPE,
        )

    return arrow_udf(match_batch, from_arrow_type(_TEMPLATE_MATCH_TYPE))(own, *others)


def _compare_beyond_near_duplicates(
    matches: DataFrame, outlines: DataFrame, min_slice_pages: int
) -> DataFrame:
    """Compare pages inside a run of near-duplicates with the page before the run, or else the one after.

    That page is the ``partner`` at the run's boundary. Only keys are sorted to forward-fill it.
    """
    by_url = Timeline.of(
        matches.drop("shared"), ["host"], _URL_ORDER, min_slice_rows=min_slice_pages
    )
    interior_pages = by_url.scan(earlier=last_before(col("partner"))).rows.where(
        "is_inside"
    )
    boundary_pages = matches.where(isnotnull("partner"))
    first_partners = boundary_pages.groupBy("host").agg(
        min_by("partner", struct(*_URL_ORDER)).alias("later")
    )
    partner = coalesce("earlier", "later").alias("partner")
    pairs = materialize(
        join_lookup(interior_pages, first_partners, "host", "inner").select(
            "key", "salts", partner
        )
    )

    def join_outline(df: DataFrame, join_key: str, output_col: str) -> DataFrame:
        pages = outlines.select(
            col("key").alias(join_key), struct("path", "outline").alias(output_col)
        )
        return join_lookup(
            df, prune_to_batch(pages, pairs, [join_key]), join_key, "inner"
        )

    outline_pairs = join_outline(join_outline(pairs, "key", "own"), "partner", "other")
    return materialize(
        outline_pairs.select(
            "key",
            "salts",
            _match_template_column("own", "other")["shared"].alias("shared"),
        )
    )


def _mark_shared_lines(salted_pages: DataFrame) -> DataFrame:
    """Return the ``shared`` line mask of each distinct page on a host, with one row per ``salt`` it has."""
    outlines = (
        salted_pages.where(isnotnull("host"))
        .select(
            "host",
            "path",
            "salt",
            map_texts(_build_outline, pa.binary(), "html").alias("outline"),
        )
        .groupBy("host", "outline")
        .agg(F.min("path").alias("path"), collect_set("salt").alias("salts"))
    )
    outlines, (page_count,) = materialize_with_metrics(outlines, count("*"))
    outlines = outlines.where(octet_length("outline") > 0).withColumn(
        "key", content_hash("host", "outline")
    )

    min_slice_pages = max(
        _MIN_SLICE_PAGES,
        page_count // (4 * get_shuffle_partitions(salted_pages.sparkSession)),
    )
    by_url = Timeline.of(outlines, ["host"], _URL_ORDER, min_slice_rows=min_slice_pages)
    page = struct("path", "outline")
    key = col("key")
    with_neighbours = by_url.scan(
        before=lag_value(page),
        after=lead_value(page),
        left=lag_value(key),
        right=lead_value(key),
    ).rows
    partner = array("left", "right")[col("found.place")]
    is_inside_run = partner.isNull() & coalesce("left", "right").isNotNull()
    matches = with_neighbours.withColumn(
        "found", _match_template_column(page, "before", "after")
    ).select(
        "host",
        *_URL_ORDER,
        "salts",
        "found.shared",
        partner.alias("partner"),
        is_inside_run.alias("is_inside"),
    )
    matches, (interior_count,) = materialize_with_metrics(
        matches, count(when(col("is_inside"), True))
    )
    shared_masks = matches.where(isnotnull("partner")).select("key", "salts", "shared")
    if interior_count:
        shared_masks = shared_masks.union(
            _compare_beyond_near_duplicates(matches, outlines, min_slice_pages)
        )
    return shared_masks.select("key", explode("salts").alias("salt"), "shared")


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Extract the main text from ``html``, returning ``page_id``, ``url``, ``text`` and ``n_shared_lines``.

    Blocks are joined with a single space, and pages are never truncated. Null or empty HTML yields
    empty text. Pages on a host with identical lines, including duplicate rows, each get an output
    row but are compared as one page at their first path, so they are never each other's neighbours.
    Consecutive near-duplicates are compared with a page adjacent to their run. A page with no host
    or no comparison page is cleaned using markup only. Ties between neighbours go to the earlier one.
    Other columns are ignored, and empty input returns no rows. To handle skew, hot hosts are sorted
    in slices and duplicates of a hot page are salted.
    """
    salt = pmod(
        F.hash("page_id", "url"),
        lit(min(_MAX_SALTS, get_shuffle_partitions(pages.sparkSession))),
    )
    salted_pages = pages.select("page_id", "url", "html").withColumns(
        {"host": extract_host("url"), "path": extract_path("url"), "salt": salt}
    )
    parsed = salted_pages.withColumn(
        "page", map_texts(_build_outline_and_lines, _PARSED_PAGE_TYPE, "html")
    ).select(
        "page_id",
        "url",
        content_hash("host", "page.outline").alias("key"),
        "salt",
        "page.lines",
    )
    # Force a sort-merge join: there is a shared-line mask for every page, too many to broadcast.
    return parsed.join(
        _mark_shared_lines(salted_pages).hint("merge"), ["key", "salt"], "left"
    ).select(
        "page_id",
        "url",
        arrow_udf(_assemble_main_texts, "string")("lines", "shared").alias("text"),
        zeroifnull(array_size(array_remove("shared", False))).alias("n_shared_lines"),
    )
