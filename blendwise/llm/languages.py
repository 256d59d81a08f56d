"""Language detection by compression.

A text compresses best with a dictionary of its own language.  Every known
language has a raw-content zstandard dictionary: pieces of its documents, drawn
evenly.  A text is compressed with each of them, in blocks short enough that
the dictionary matters more than what the text repeats itself.  The language with
the smallest result wins; a prior, the language's share of the documents, decides
between near equals.  Where the runner-up is close, the answer is marked as rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blendwise.llm.columns import draw_of

UNDETERMINED = "und"
BLOCK_BYTES = 4096
# Searches the dictionary thoroughly; faster strategies miss half of what languages differ in.
_PARAMETERS = zstandard.ZstdCompressionParameters(
    strategy=zstandard.STRATEGY_LAZY2, window_log=18, chain_log=17, hash_log=17, search_log=5, min_match=4,
    target_length=64, write_content_size=False, write_checksum=False, write_dict_id=False)
# Bits of difference that double the odds between two languages.
_BITS_PER_DOUBLING = 16


@dataclass(frozen=True)
class Dictionaries:
    """Per language, the content of its dictionary and its share of the documents learned from."""

    content: dict[str, bytes]
    share: dict[str, float]


def learn(documents: DataFrame, lang: str = "lang", text: str = "text", excerpts: int = 1000, excerpt_chars: int = 512,
          dictionary_bytes: int = 1 << 17) -> Dictionaries:
    """Dictionaries of at most ``dictionary_bytes`` for every language of ``documents``.

    Each is made of up to ``excerpts`` pieces of ``excerpt_chars``, one per document,
    drawn by a hash of the text; so much comes to the driver for each language.  Rows
    without language or text are left out, and copies of a text give one piece.
    """
    draw, room = draw_of(text, 0), F.greatest(F.length(text) - excerpt_chars, F.lit(0)) + 1
    known = documents.where(F.col(lang).isNotNull() & (F.length(text) > 0)).select(F.col(lang).alias("lang"), text)
    counts = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    # The lowest draws are wanted; those that cannot be among them stay where they are, however large a language is.
    highest = documents.sparkSession.createDataFrame(
        [(name, int(min(1.0, 4 * excerpts / n) * (2**63 - 1024))) for name, n in counts.items()], "lang string, highest long")
    drawn = (known.join(F.broadcast(highest), "lang").withColumn("draw", draw).where("draw <= highest")
             .select("lang", "draw", F.substring(text, (1 + F.col("draw") % room).cast("int"), F.lit(excerpt_chars)).alias("piece"))
             .distinct().withColumn("place", F.row_number().over(Window.partitionBy("lang").orderBy("draw", "piece")))
             .where(F.col("place") <= excerpts))
    pieces: dict[str, list[str]] = {}
    for row in drawn.orderBy("lang", "place").collect():
        pieces.setdefault(row["lang"], []).append(row["piece"].lower())
    return Dictionaries({k: "\n".join(v).encode()[:dictionary_bytes] for k, v in pieces.items()},
                        {k: n / sum(counts.values()) for k, n in counts.items()})


class Detector:
    def __init__(self, learned: Dictionaries):
        self.langs = sorted(learned.content)
        self.prior = -np.log2([learned.share[x] for x in self.langs])
        self.compressors = []
        for name in self.langs:
            content = zstandard.ZstdCompressionDict(learned.content[name], dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            content.precompute_compress(compression_params=_PARAMETERS)
            self.compressors.append(zstandard.ZstdCompressor(dict_data=content, compression_params=_PARAMETERS))

    def detect(self, text: str) -> tuple[str, float]:
        """The language of a text, and the chance that it is the right one."""
        data = text.lower().encode()
        blocks = [data[i:i + BLOCK_BYTES] for i in range(0, len(data), BLOCK_BYTES)]
        bits = np.array([8 * sum(len(c.compress(block)) for block in blocks) for c in self.compressors]) + self.prior
        odds = 2.0 ** ((bits.min() - bits) / _BITS_PER_DOUBLING)
        return self.langs[int(bits.argmin())], float(1 / odds.sum())


def with_language(documents: DataFrame, learned: Dictionaries, least: float = 0.6,
                  doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: doc_id, lang_pred, score and rejected.

    ``lang_pred`` is a learned language, or ``und`` with score 0 for text that is null
    or has no letter, or if no language is known.  ``rejected`` says that the score,
    from 0 to 1, is below ``least``: another language compresses the text nearly as well.
    """
    id_type = documents.schema[doc_id].dataType.simpleString()

    def detect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        detector = Detector(learned)
        for batch in batches:
            texts = batch.column(1)
            letters = pc.fill_null(pc.match_substring_regex(texts, r"\pL"), False).to_pylist()
            found = [detector.detect(t.as_py()) if has and detector.langs else (UNDETERMINED, 0.0)
                     for t, has in zip(texts, letters)]
            scores = np.array([score for _, score in found])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([name for name, _ in found], pa.string()), pa.array(scores, pa.float64()),
                 pa.array(scores < least, pa.bool_())], ["doc_id", "lang_pred", "score", "rejected"])

    return (documents.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
            .mapInArrow(detect, f"doc_id {id_type}, lang_pred string, score double, rejected boolean"))
