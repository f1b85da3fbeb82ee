"""Fill-in-the-middle examples: texts cut in three, with the middle moved to the end.

A text is a sequence of units (code points by default).  One full match of
``(unit)*`` keeps the end of every repetition, which gives the number of units
and both cut offsets at once.  The cuts and the form depend on the seed and the
document id alone, so a rerun gives the same examples.

Forms: ``psm`` is ``<P>prefix<S>suffix<M>middle``, ``spm`` is
``<S>suffix<P>prefix<M>middle``, and ``plain`` is the text itself.  ``restore``
gives back the text of any of them.

Defined results: null and empty texts, texts that hold a marker and texts that
aren't a sequence of units stay plain; a null id is drawn like an empty one;
rows with the same id and text give the same example; an empty table gives an
empty one.  Other columns of the input are ignored, whatever their names.

A task holds one text and about 60 bytes for each of its units at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratolake.llm.textbytes import text_slices
from stratolake.sources import tables

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
CODE_POINT = r"(?s:.)"


def _draws(doc_id: Column, seed: int) -> Column:
    """Four independent numbers from 0 to 2^32 - 1 for a document."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    return F.array(*[F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)])


def rearrange(documents: DataFrame, unit: str = CODE_POINT, seed: int = 1, moved_percent: int = 90, suffix_first_percent: int = 20) -> DataFrame:
    """One example per document: doc_id, n, form, prefix_chars, middle_chars and output.

    ``n`` counts the text's units.  ``moved_percent`` of the texts are
    rearranged, ``suffix_first_percent`` of those with the suffix first.  Both
    lengths are in code points, and null for plain texts.
    """
    schema = pa.schema([
        ("doc_id", pa.int64()), ("n", pa.int64()), ("form", pa.string()),
        ("prefix_chars", pa.int64()), ("middle_chars", pa.int64()), ("output", pa.string()),
    ])

    def example(text: str, draws: list[int]) -> tuple:
        match = units.fullmatch(text)
        ends = match.ends(1) if match else []
        n = len(ends)
        if not n or draws[2] % 100 >= moved_percent or any(marker in text for marker in (PREFIX, SUFFIX, MIDDLE)):
            return n, "plain", None, None, text
        first, second = sorted(draw % (n + 1) for draw in draws[:2])
        start, end = (ends[k - 1] if k else 0 for k in (first, second))
        prefix, middle, suffix = PREFIX + text[:start], MIDDLE + text[start:end], SUFFIX + text[end:]
        if draws[3] % 100 < suffix_first_percent:
            return n, "spm", start, end - start, suffix + prefix + middle
        return n, "psm", start, end - start, prefix + suffix + middle

    # Possessive: a repetition once matched is never given back, so nothing is stored for backtracking.
    units = regex.compile(f"({unit})*+")

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop, _, _ in text_slices(batch.column("text")):
                part = batch.slice(start, stop - start)
                texts, draws = part.column("text").to_pylist(), part.column("draws").to_pylist()
                made = zip(*(example(text or "", drawn) for text, drawn in zip(texts, draws)))
                columns = [pa.array(values, field.type) for values, field in zip(made, list(schema)[1:])]
                yield pa.record_batch([part.column("doc_id").cast(pa.int64()), *columns], schema=schema)

    drawn = documents.select("doc_id", "text", _draws(F.col("doc_id"), seed).alias("draws"))
    return drawn.mapInArrow(convert, "doc_id BIGINT, n BIGINT, form STRING, prefix_chars BIGINT, middle_chars BIGINT, output STRING")


def restore(output: Column, form: Column) -> Column:
    """The text that an example was made from."""
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}")
    prefix = F.when(form == "psm", parts[1]).otherwise(parts[2])
    suffix = F.when(form == "psm", parts[2]).otherwise(parts[1])
    return F.when(form == "plain", output).otherwise(F.concat(prefix, parts[3], suffix))


def document_examples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rearrange every document; digests of the example and of the text restored from it."""
    made = rearrange(tables.read_table(spark, tables_dir, "documents"))
    return made.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restore(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )
