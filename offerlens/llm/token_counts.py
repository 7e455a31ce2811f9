"""Token counts of whole texts without moving a single word between executors.

A first pass over all texts lets every task keep its most frequent word
segments; the merged summary gives a compact table of segment lengths that is
sent to all tasks.  The second pass looks each segment up there, and encodes the
rest once per task through a cache.  The table only saves time: a segment that
is missing in it is encoded, so the counts never depend on it.

Null and empty texts have no tokens.
"""

from __future__ import annotations

import json
import os
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlens.llm.bpe import Segments
from offerlens.llm.common import chunks, texts, with_column

TABLE_ROWS = 20_000
"""Segments in the table that every task receives; at most a few hundred KB."""


def _largest(counts: Counter, rows: int) -> Counter:
    return Counter(dict(sorted(counts.items(), key=lambda item: (-item[1], item[0]))[:rows]))


def frequent_segments(df: DataFrame, text: str = "text", rows: int = TABLE_ROWS) -> list[str]:
    """The most frequent space-separated segments of all texts.

    Tasks send one summary of at most ``rows`` segments each, merged in a tree.
    """
    def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in chunks(batches, text):
            # Segments found once in a piece of text are left out: they would fill the summary for nothing.
            found = pc.value_counts(pc.list_flatten(pc.split_pattern(batch.column(text), " ")))
            found = found.filter(pc.greater(found.field("counts"), 1))
            counts.update(dict(zip(found.field("values").to_pylist(), found.field("counts").to_pylist(), strict=True)))
            if len(counts) > 20 * rows:
                counts = _largest(counts, 10 * rows)
        counts = Counter({segment: n for segment, n in counts.items() if len(segment) <= 64})
        yield pa.RecordBatch.from_pydict({"summary": [json.dumps(_largest(counts, rows))]})

    def merge(left: str, right: str) -> str:
        return json.dumps(_largest(Counter(json.loads(left)) + Counter(json.loads(right)), rows))

    summaries = df.select(text).mapInArrow(summarize, "summary string").rdd.map(lambda row: row.summary)
    return list(json.loads(summaries.treeReduce(merge))) if summaries.getNumPartitions() else []


def count_tokens(df: DataFrame, definition: str, text: str = "text", into: str = "n_tokens") -> DataFrame:
    """Replace column ``text`` by its number of tokens under the vocabulary file's text ``definition``."""
    from tokenizers import Tokenizer

    frequent = [segment for segment in frequent_segments(df, text) if segment.strip() == segment != ""]
    lengths = [len(encoding.ids) for encoding in Tokenizer.from_str(definition).encode_batch(
        [" " + segment for segment in frequent], add_special_tokens=False)]
    table = dict(zip(frequent, lengths, strict=True))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()

        class Lengths(Segments):
            def __missing__(self, segment: str) -> int:
                known = table.get(segment)
                return known if known is not None else super().__missing__(segment)

        segments = Lengths(lambda part: len(tokenizer.encode(part, add_special_tokens=False).ids))
        for batch in chunks(batches, text):
            counted = [sum(segments.of(value)) for value in texts(batch, text)]
            yield with_column(batch, text, into, pa.array(counted, pa.int64()))

    kept = df.drop(text, into)
    return df.select(*kept.columns, text).mapInArrow(run, kept.withColumn(into, F.lit(None).cast("long")).schema)


def sized_documents(documents: DataFrame, definition: str, limit: int = 1024) -> DataFrame:
    """Per document: UTF-8 bytes, tokens, and whether it exceeds ``limit`` tokens."""
    sized = documents.select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "text")
    return count_tokens(sized, definition).withColumn("over_limit", F.col("n_tokens") > limit)
