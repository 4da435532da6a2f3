"""Main text extraction for web pages, based on content repeated across a host's pages.

Each page is tokenised into a stream, with one token per text block and its tag. A host's streams
are concatenated, and a suffix array finds the long substrings shared by distinct pages. Shared
substrings are boilerplate, and the unique runs locate the article. Markup rules then remove what
repetition cannot detect: comments and adverts that differ on every page.

A large host is split across many suffix arrays whose counts are summed, so the result does not
depend on the partitioning. The texts are shuffled once, in compressed form.
"""

import json
from collections import Counter
from collections.abc import Iterator
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    collect_list,
    count,
    inline,
    struct,
)

from marklake.llm.batches import (
    bounded_slices,
    list_array,
    sizes_to_offsets,
    struct_array,
    apply_arrow_kernel,
)
from marklake.llm.columns import (
    null_to_empty,
    build_struct,
    unique_column_name,
    with_struct_fields,
    with_lookup,
)
from marklake.llm.html_blocks import HEADINGS, PROSE_TAGS, Block, Page, parse_page
from marklake.llm.suffix_array import find_long_substrings
from marklake.llm.url_filter import extract_host
from marklake.operators.keyed import join_unique
from marklake.sources.scratch import checkpoint

_PARSED_SCHEMA = "stream bigint, tokens array<bigint>, widths array<int>, packed binary"
_EXTRACTED_SCHEMA = (
    "text string, n_chars bigint, n_repeated_chars bigint, n_other_chars bigint"
)


class RepetitionThresholds(NamedTuple):
    """Thresholds for classifying repeated text of at least ``min_chars`` as boilerplate.

    The text must occur on ``min_pages`` distinct pages. Articles also quote and copy one another,
    so text styled like the article body must occur on ``template_share`` of the host's pages as
    well. If the article has its own container element, such text must also occur on
    ``min_template_pages`` pages, and any other text in the container on half of ``template_share``.
    """

    min_chars: int = 20
    min_pages: int = 2
    template_share: float = 0.8
    min_template_pages: int = 6


def extract_main_text(
    pages: DataFrame, thresholds: RepetitionThresholds = RepetitionThresholds()
) -> DataFrame:
    """Replace each page's ``html`` with its main ``text``, one block per line, and ``n_chars``.

    ``n_repeated_chars`` and ``n_other_chars`` count the characters removed as repeated boilerplate
    and for other reasons. Pages of a host with identical blocks count once, so duplicates do not
    mark each other as boilerplate. Pages with no host in their ``url`` are treated as one host.
    Null html, or a page with only non-content blocks, yields an empty text. All rows and other
    columns are preserved; existing columns with the four output names are replaced.
    """
    host = extract_host(col("url"))
    parsed = apply_arrow_kernel(
        _parse_pages,
        build_struct(host=host, html=null_to_empty("html")),
        _PARSED_SCHEMA,
    )
    streams = with_struct_fields(pages.select("url", "html"), parsed)
    streams = streams.select(
        host.alias("host"), "stream", "tokens", "widths"
    ).distinct()

    def assemble_texts(rows: pa.StructArray) -> pa.Array:
        decompress = zstandard.ZstdDecompressor().decompress
        results = []
        for packed, repeats, host_pages in zip(
            *(field.to_pylist() for field in rows.flatten())
        ):
            fields, *layout = json.loads(decompress(packed))
            page = Page([Block(*block) for block in zip(*fields)], *layout)
            results.append(
                _assemble_main_text(page, repeats or [], host_pages or 1, thresholds)
            )
        count_fields = dict.fromkeys(
            ["n_chars", "n_repeated_chars", "n_other_chars"], pa.int64()
        )
        return pa.array(results, pa.struct({"text": pa.string(), **count_fields}))

    page_col = unique_column_name(pages, "page")

    def with_repeats(match: Column) -> dict[str, Column]:
        return {
            page_col: struct(
                col(page_col)["packed"], match["repeats"], match["host_pages"]
            )
        }

    # Parsing twice is cheaper than materialising every parsed page between the two uses.
    packed = with_struct_fields(pages, struct(parsed.alias(page_col))).drop("html")
    packed = packed.withColumn(page_col, col(page_col).dropFields("tokens", "widths"))
    repeats = checkpoint(_find_repeats(streams, thresholds))
    matched = with_lookup(packed, col(page_col)["stream"], repeats, with_repeats)
    return with_struct_fields(
        matched, apply_arrow_kernel(assemble_texts, col(page_col), _EXTRACTED_SCHEMA)
    ).drop(page_col)


def _parse_pages(rows: pa.StructArray) -> pa.Array:
    """Tokenise pages, hashing in the host so that several small hosts can share a suffix array."""
    compress = zstandard.ZstdCompressor(level=6).compress
    stream_ids = []
    tokens = []
    widths = []
    packed = []
    for host, html in zip(*(field.to_pylist() for field in rows.flatten())):
        page = parse_page(html)
        block_keys = (
            f"{host}/{block.tag}/{block.text}".encode() for block in page.blocks
        )
        tokens.append(b"".join(map(xxhash.xxh3_64_digest, block_keys)))
        stream_ids.append(xxhash.xxh3_64_digest(tokens[-1]))
        widths += [block.chars for block in page.blocks]
        packed.append(compress(_serialise_page(page)))
    sizes = np.array([len(stream) // 8 for stream in tokens])
    return struct_array(
        stream=np.frombuffer(b"".join(stream_ids), np.int64),
        tokens=list_array(sizes, np.frombuffer(b"".join(tokens), np.int64)),
        widths=list_array(sizes, np.array(widths, np.int32)),
        packed=pa.array(packed, pa.binary()),
    )


def _serialise_page(page: Page) -> bytes:
    """Serialise a page to JSON with columnar blocks, omitting the text of non-content blocks."""
    blocks = (
        block._replace(text="") if block.is_furniture else block
        for block in page.blocks
    )
    return json.dumps(
        [list(zip(*blocks)), *page[1:]], ensure_ascii=False, separators=",:"
    ).encode()


def _find_repeats(streams: DataFrame, thresholds: RepetitionThresholds) -> DataFrame:
    """Return the ``repeats`` (position, length, pages) and host page count per ``stream``."""

    def list_substrings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            chunk
            for batch in batches
            for chunk in bounded_slices(batch.to_struct_array())
        ):
            hosts, stream_ids, tokens, widths = chunk.flatten()
            columns = (tokens.flatten(), widths.flatten(), tokens.value_lengths())
            for matches in find_long_substrings(
                *map(np.asarray, columns), thresholds.min_chars
            ):
                yield pa.record_batch(
                    {
                        "host": hosts.take(
                            matches.streams[sizes_to_offsets(matches.n_places)[:-1]]
                        ),
                        "substring": matches.fingerprints,
                        "length": matches.lengths,
                        "pages": matches.n_streams,
                        "stream": list_array(
                            matches.n_places, stream_ids.take(matches.streams)
                        ),
                        "position": list_array(
                            matches.n_places, matches.positions.astype(np.int32)
                        ),
                    }
                )

    schema = (
        "host string, substring bigint, length bigint, pages bigint, "
        "stream array<bigint>, position array<int>"
    )
    by_host = streams.hint("rebalance", "host").sortWithinPartitions("host")
    substrings = by_host.mapInArrow(list_substrings, schema)
    page_counts = substrings.groupBy("substring").agg(F.sum("pages").alias("pages"))
    repeated = page_counts.filter(col("pages") >= thresholds.min_pages)
    by_stream = (
        join_unique(substrings.drop("pages"), repeated, ["substring"], "inner")
        .select("host", "length", "pages", inline(arrays_zip("stream", "position")))
        .groupBy("stream", "host")
        .agg(collect_list(array("position", "length", "pages")).alias("repeats"))
    )
    host_sizes = streams.groupBy("host").agg(count("*").alias("host_pages"))
    return join_unique(by_stream, host_sizes, ["host"], "inner").drop("host")


def _assemble_main_text(
    page: Page, repeats: list, host_pages: int, thresholds: RepetitionThresholds
) -> tuple:
    """Return (text, n_chars, n_repeated_chars, n_other_chars) for a page."""
    blocks = page.blocks
    page_counts = [1] * len(blocks)
    for position, length, n_pages in repeats:
        for i in range(position, position + length):
            page_counts[i] = max(page_counts[i], n_pages)
    # Discount repeated text: a block on n pages contributes 1/n of its length to each.
    weighted_chars = [
        0 if block.is_furniture or block.is_link else block.chars / n_pages
        for block, n_pages in zip(blocks, page_counts)
    ]
    # If even the least frequent text occurs on several pages, they are copies of one article.
    n_copies = min(
        (n_pages for n_pages, chars in zip(page_counts, weighted_chars) if chars),
        default=1,
    )
    base_threshold = max(thresholds.min_pages, n_copies + 1)
    template_threshold = max(base_threshold, thresholds.template_share * host_pages)
    headlines = [
        i
        for i, block in enumerate(blocks)
        if block.tag == "h1"
        and not block.is_furniture
        and page_counts[i] < template_threshold
    ]
    container = (
        page.article
        or _find_content_container(page, weighted_chars, headlines)
        or page.main
    )
    non_prose_threshold = base_threshold
    if container:
        non_prose_threshold, template_threshold = max(
            base_threshold, template_threshold / 2
        ), max(template_threshold, thresholds.min_template_pages)
    article_range = range(*(container or (0, len(blocks))))
    title_index = max((i for i in headlines if i < article_range.stop), default=None)
    chars_by_style: Counter[tuple[str, str]] = Counter()
    for i in article_range:
        chars_by_style[blocks[i].tag, blocks[i].classes] += weighted_chars[i]
    body_style = max(chars_by_style, key=chars_by_style.get, default=None)

    lines, repeated_chars, other_chars = [], 0, 0
    for i, block in enumerate(blocks):
        in_article = (i in article_range or i == title_index) and not block.is_furniture
        is_prose = (block.tag, block.classes) == body_style or block.tag in HEADINGS
        is_prose |= bool(container) and block.tag in PROSE_TAGS and not block.classes
        is_menu = block.is_link and not (container and is_prose and block.tag != "li")
        if page_counts[i] >= (
            (template_threshold if is_prose else non_prose_threshold)
            if in_article
            else base_threshold
        ):
            repeated_chars += block.chars
        elif in_article and not is_menu:
            lines.append(block.text)
        else:
            other_chars += block.chars
    text = "\n".join(lines)
    return text, len(text), repeated_chars, other_chars


def _find_content_container(
    page: Page, weighted_chars: list[float], headlines: list[int]
) -> tuple | None:
    """Find the smallest container with the headline and at least a quarter of the weighted text.

    Fall back to the smallest container with at least two thirds of that text.
    """
    prefix_sums = list(accumulate(weighted_chars, initial=0))
    main_start, main_end = page.main or (0, len(weighted_chars))
    headline = next((i for i in headlines if main_start <= i < main_end), -1)
    candidates = []
    for start, end in page.containers:
        has_headline = start <= headline < end
        share = (prefix_sums[end] - prefix_sums[start]) / max(
            1, prefix_sums[main_end] - prefix_sums[main_start]
        )
        if main_start <= start < end - 1 < main_end and share >= (
            1 / 4 if has_headline else 2 / 3
        ):
            candidates.append((not has_headline, end - start, (start, end)))
    return min(candidates)[2] if candidates else None
