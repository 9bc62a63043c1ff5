"""Built-in array and text expressions that scale to long texts with many spans."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Appending copies the array and seeking to a code point scans the string, so both are done on small chunks.
_CHUNK_SIZE = 256
_PAGE_SIZE = 1024


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once, no matter how many times ``body`` references it."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def prefix_scan(
    values: Column,
    combine: Callable[[Column, Column], Column],
    identity: Column | int = 0,
) -> Column:
    """Return ``identity`` followed by the running aggregates of ``values``. ``combine`` must be associative."""
    identity = F.lit(identity)

    def scan(items: Column, seed: Column) -> Column:
        return F.aggregate(
            items,
            F.array(seed),
            lambda acc, item: F.array_append(acc, combine(F.element_at(acc, -1), item)),
        )

    def split_into_chunks(items: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(items) + 1, F.lit(_CHUNK_SIZE))
        return F.transform(starts, lambda start: F.slice(items, start, _CHUNK_SIZE))

    def scan_chunks(chunks: Column) -> Column:
        seeds = scan(
            F.transform(chunks, lambda chunk: F.aggregate(chunk, identity, combine)),
            identity,
        )
        seeds = F.slice(seeds, 1, F.size(chunks))
        return F.flatten(
            F.zip_with(
                chunks,
                seeds,
                lambda chunk, seed: F.slice(scan(chunk, seed), 2, _CHUNK_SIZE),
            )
        )

    return F.concat(F.array(identity), let(let(values, split_into_chunks), scan_chunks))


def span_texts(text: Column, spans: Column) -> Column:
    """Extract the text of each span. ``start`` and the exclusive ``end`` are 0-based code point offsets."""
    return let(
        _split_into_pages(text),
        lambda pages: F.transform(
            spans, lambda span: _substring_from_pages(pages, span["start"], span["end"])
        ),
    )


def replace_spans(
    text: Column, spans: Column, replacement: Callable[[Column], Column]
) -> Column:
    """Replace each span with ``replacement(span)``. Overlapping spans are merged and use the first one's replacement.

    ``text`` and ``spans`` should be plain column references, and the spans must be sorted by start.
    """

    def rewrite_text(pages: Column, max_ends: Column) -> Column:
        def concat_gap_and_replacement(span: Column, index: Column) -> Column:
            gap = _substring_from_pages(pages, max_ends[index], span["start"])
            return F.when(
                span["start"] >= max_ends[index], F.concat(gap, replacement(span))
            )

        tail = F.substr(text, F.element_at(max_ends, -1) + 1)
        return F.concat(
            F.array_join(F.transform(spans, concat_gap_and_replacement), ""), tail
        )

    max_ends = prefix_scan(
        F.transform(spans, lambda span: span["end"]),
        lambda acc, end: F.greatest(acc, end),
    )
    replaced = let(
        _split_into_pages(text),
        lambda pages: let(max_ends, lambda max_ends: rewrite_text(pages, max_ends)),
    )
    return F.when(F.size(spans) > 0, replaced).otherwise(text)


def _split_into_pages(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(f"(?s).{{1,{_PAGE_SIZE}}}+"), 0)


def _substring_from_pages(pages: Column, start: Column, end: Column) -> Column:
    covering_pages = F.slice(
        pages,
        (start / _PAGE_SIZE).cast("int") + 1,
        ((end - start) / _PAGE_SIZE).cast("int") + 2,
    )
    return F.substring(
        F.array_join(covering_pages, ""), start % _PAGE_SIZE + 1, end - start
    )
