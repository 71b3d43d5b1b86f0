"""Toxic text, by how well it compresses.

Two zstandard dictionaries are trained: one on the words that mark toxic documents, one on
ordinary text. A window of toxic text takes fewer bytes with the first than with the
second, and a document is as toxic as its most toxic window, so one insult in a long text
counts in full. The saving from which a document counts as toxic is calibrated on labelled
documents that neither dictionary has seen."""

from __future__ import annotations

import math
import re
from collections.abc import Callable

import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkstats.llm.rows import held_out, id_hash, kept, only, sample_by_id, written
from linkstats.sources.tables import read_table

LETTERS = re.compile(r"[^\W\d_]+")
#: Follows every window and ends both dictionaries: zstandard looks for no match in the last
#: bytes of its input and stores very short input as it is, and this keeps windows clear of both.
FRAME = b"\n0123456789abcdefghij\n"
SETTINGS = dict(write_content_size=False, write_checksum=False, write_dict_id=False, format=zstandard.FORMAT_ZSTD1_MAGICLESS, min_match=3)
LONGEST_WINDOW = 48
CACHED_WINDOWS = 100_000
NO_SAVING = -99
#: Bytes that one reference to a dictionary takes.
REFERENCE = 3


def compressor(words: tuple[str, ...]) -> zstandard.ZstdCompressor:
    """A compressor with a dictionary of the words, the most telling ones nearest its end,
    where references are shortest."""
    content = ("  ".join(("", *reversed(words))) + " ").encode() + FRAME
    trained = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    return zstandard.ZstdCompressor(dict_data=trained, compression_params=zstandard.ZstdCompressionParameters.from_level(9, **SETTINGS))


class Savings(dict):
    """Window to its saving: twice the bytes that the toxic dictionary saves against the
    ordinary one, less the bytes it leaves unexplained, so that an ordinary word that holds
    a piece of a toxic one counts for little. Filled on demand and emptied when it holds
    ``CACHED_WINDOWS``."""

    def __init__(self, toxic: tuple[str, ...], ordinary: tuple[str, ...]) -> None:
        self.toxic, self.ordinary = compressor(toxic).compress, compressor(ordinary).compress
        self.covered = len(self.toxic(FRAME)) + REFERENCE

    def __missing__(self, word: str) -> int:
        data = f" {word} ".encode() + FRAME
        if len(self) >= CACHED_WINDOWS:
            self.clear()
        toxic = len(self.toxic(data))
        self[word] = saved = 2 * (len(self.ordinary(data)) - toxic) - max(0, toxic - self.covered)
        return saved

    def most(self, text: str | None) -> int:
        """The largest saving of any window of the whole text. A window is a word; longer
        runs of letters are cut into windows that overlap by half."""
        words = set(LETTERS.findall((text or "").lower()))
        for long in [w for w in words if len(w) > LONGEST_WINDOW]:
            words.remove(long)
            words.update(long[i : i + LONGEST_WINDOW] for i in range(0, len(long), LONGEST_WINDOW // 2))
        return max(map(self.__getitem__, words), default=NO_SAVING)


def chance_of_more(toxic: int, ordinary: int, share: float) -> float:
    """The chance that at least ``toxic`` of ``toxic + ordinary`` documents are toxic, if each
    is with a chance of ``share``."""
    n = toxic + ordinary
    ways = lambda k: math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1)
    return sum(math.exp(ways(k) + k * math.log(share) + (n - k) * math.log1p(-share)) for k in range(toxic, n + 1))


def train_dictionaries(labelled: DataFrame, ordinary_words: int = 3000, toxic_words: int = 3000) -> tuple[tuple[str, ...], tuple[str, ...]]:
    """The words of the toxic and of the ordinary dictionary, most varied or frequent first.

    A word belongs to toxic text if a document that holds it is more likely toxic than not,
    and if chance does not explain how much more often toxic documents hold it than ordinary
    ones, given the number of words tried. So a few ordinary documents with an insult, or
    wrong labels, do not clear it. Equal documents count once, and a word counts in no more
    toxic documents than it has different neighbours there, which keeps the words of a
    much-copied toxic document out."""
    words = F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}+"), F.lit(0))
    split = written(labelled.select("toxic", words.alias("words")).distinct(), "toxicity-words")
    sides = {r["toxic"]: r["count"] for r in split.groupBy("toxic").count().collect()}
    if len(sides) < 2:
        return (), ()
    share = sides[1] / sum(sides.values())
    holding = lambda toxic: split.where(F.col("toxic") == toxic).select(F.explode(F.array_distinct("words")).alias("word")).groupBy("word").count()
    ordinary = written(holding(0), "ordinary-words")
    place = F.transform("words", lambda w, i: F.struct(w.alias("word"), F.get("words", i - 1).alias("before"), F.get("words", i + 1).alias("after")))
    varied = split.where("toxic = 1").select(F.explode(place).alias("at")).select("at.*").distinct().groupBy("word").agg(F.count("*").alias("places"))
    varied = written(varied, "toxic-words")
    allowed = 0.05 / max(varied.count(), 1)
    least = max(3, math.ceil(math.log(allowed) / math.log(share)))
    likely = varied.where(F.col("places") >= least).join(holding(1).withColumnRenamed("count", "toxic"), "word")
    likely = likely.join(ordinary.withColumnRenamed("count", "ordinary"), "word", "left").fillna(0, ["ordinary"])
    likely = likely.where("toxic > ordinary").select("word", "places", F.least("places", "toxic").alias("count"), "ordinary").where(F.col("count") >= least)
    telling = [r for r in likely.orderBy(F.desc("places"), "word").collect() if chance_of_more(r["count"], r["ordinary"], share) <= allowed]
    toxic = tuple(r["word"] for r in telling[:toxic_words])
    common = ordinary.orderBy(F.desc("count"), "word").limit(ordinary_words + len(toxic)).collect()
    return toxic, tuple(r["word"] for r in common if r["word"] not in set(toxic))[:ordinary_words]


def most_saved(words: tuple[tuple[str, ...], tuple[str, ...]]) -> Callable[[str], Column]:
    """The largest saving in a text, as a function of its column."""

    @F.pandas_udf("int")
    def saved(texts: pd.Series) -> pd.Series:
        return texts.map(kept(Savings, *words).most).astype("int32")

    return saved if words[0] else lambda text: F.lit(NO_SAVING)


def calibrated_saving(counts: list[tuple[int, int, int]]) -> int:
    """The saving from which a document is more likely toxic than not, with the fewest
    errors over (toxic, saving, documents); the middle one if several do equally well."""
    errors = {
        limit: sum(n for toxic, saved, n in counts if (saved >= limit) != bool(toxic))
        for limit in range(1, max([saved for _, saved, _ in counts], default=0) + 2)
    }
    best = [limit for limit, wrong in errors.items() if wrong == min(errors.values())]
    return best[(len(best) - 1) // 2]


def learn_toxicity(documents: DataFrame, labels: DataFrame, labelled_rows: int = 16000) -> tuple[tuple[tuple[str, ...], tuple[str, ...]], int]:
    """Both dictionaries and the calibrated limit, from about ``labelled_rows`` of the
    labelled documents that are not held out."""
    texts = only(documents, doc_id="long", text="string")
    known = only(labels, doc_id="long", toxic="int").where("toxic is not null").where(~held_out())
    known = sample_by_id(known, labelled_rows, "doc_id")
    labelled = written(texts.where("text is not null").join(F.broadcast(known), "doc_id"), "toxicity-labels")
    check = id_hash("doc_id") % 4 == 0
    words = train_dictionaries(labelled.where(~check))
    seen = labelled.where(check).select("toxic", most_saved(words)("text").alias("saved")).groupBy("toxic", "saved").count().collect() if words[0] else []
    return words, calibrated_saving([tuple(r) for r in seen])


def toxicity_scorer(documents: DataFrame, labels: DataFrame, labelled_rows: int = 16000, threshold: float = 0.7) -> Callable[[str], Column]:
    """The toxicity of a text from 0 to 1, as a function of its column, learnt from the labelled
    ones of ``documents``.

    Scores pass ``threshold`` exactly where the saving reaches the calibrated limit. Null and
    empty texts, and texts without letters, score near 0, and so does every text when the
    labels are of one class or missing. Labels belong to documents by doc_id; repeated rows
    count once in training, and further columns of either table are ignored."""
    words, limit = learn_toxicity(documents, labels, labelled_rows)
    edge = math.log(threshold / (1 - threshold)) + 1e-9
    return lambda text: 1 / (1 + F.exp(-(most_saved(words)(text) - limit) - edge))


def score_toxicity(documents: DataFrame, labels: DataFrame, labelled_rows: int = 16000, threshold: float = 0.7) -> DataFrame:
    """doc_id, held_out, score and predicted of every document, see :func:`toxicity_scorer`.
    Repeated rows give repeated results."""
    score = toxicity_scorer(documents, labels, labelled_rows, threshold)
    scored = only(documents, doc_id="long", text="string").select("doc_id", held_out().alias("held_out"), score("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def without_toxic(documents: DataFrame, labels: DataFrame, threshold: float = 0.7) -> DataFrame:
    """The documents, all columns kept, whose text scores below ``threshold``. Each row is
    judged by its own text where it lies."""
    return documents.where(toxicity_scorer(documents, labels, threshold=threshold)("text") < threshold)


def toxicity_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toxicity score of every document."""
    return score_toxicity(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
