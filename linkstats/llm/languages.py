"""Language of texts, by a string kernel.

Two texts are compared by the character n-grams (one to three letters, word ends included)
that occur in both, each counted once: the blended-spectrum presence kernel, as a cosine.
Kernel ridge regression, one language against the rest, is fitted with the Nyström method:
only the kernel values against a few hundred landmark passages enter it. As the kernel is
a scalar product of presence vectors, landmarks and weights fold into one matrix, and
scoring a batch of texts is one matrix product."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkstats.llm.rows import HASH_SPAN, held_out, only
from linkstats.sources.tables import read_table

BUCKETS = 1 << 15
UNKNOWN = "und"
ROWS_AT_ONCE = 256
ODD = np.array([0x9E3779B1, 0x85EBCA6B, 0xC2B2AE35], np.uint32)


@lru_cache(maxsize=1)
def lower_letters() -> np.ndarray:
    """For every code point its lower-case letter, or 0 where it is no letter."""
    table = np.zeros(0x110000, np.uint32)
    for code in range(0x323B0):
        letter = chr(code)
        if letter.isalpha():
            table[code] = ord(letter.lower()[0])
    return table


def gram_presence(text: str | None) -> np.ndarray | None:
    """Which hashed n-grams the whole text holds; null without any letter. Everything but
    letters counts as one space between words."""
    codes = lower_letters()[np.frombuffer((text or "").encode("utf-32-le", "replace"), "<u4")]
    if not codes.any():
        return None
    edged = np.concatenate(([0], codes, [0]))
    codes = edged[np.concatenate(([True], (edged[1:] != 0) | (edged[:-1] != 0)))].astype(np.uint32)
    present, key = np.zeros(BUCKETS, bool), np.zeros(len(codes), np.uint32)
    for n in range(3):
        key = (key[: len(codes) - n] + codes[n:] + np.uint32(n + 1)) * ODD[n]
        key ^= key >> np.uint32(15)
        present[key & np.uint32(BUCKETS - 1)] = True
    return present


@dataclass
class LanguageModel:
    languages: list[str]
    weights: np.ndarray  # buckets x languages

    def predict(self, texts: list[str | None]) -> tuple[list[str], list[float]]:
        """The language with the highest value, and a score from 0 to 1 that grows with its
        lead over the next one."""
        names, scores = [UNKNOWN] * len(texts), [0.0] * len(texts)
        for start in range(0, len(texts), ROWS_AT_ONCE):
            found = [(i, p) for i in range(start, min(start + ROWS_AT_ONCE, len(texts))) if (p := gram_presence(texts[i])) is not None]
            if not found or not self.languages:
                continue
            rows = np.array([p for _, p in found], np.float32)
            values = rows @ self.weights / np.sqrt(rows.sum(1, keepdims=True))
            order = np.sort(values, axis=1)
            lead = order[:, -1] - order[:, -2] if values.shape[1] > 1 else order[:, -1]
            for (i, _), best, by in zip(found, values.argmax(1), np.clip(0.5 + lead / 2, 0, 1), strict=True):
                names[i], scores[i] = self.languages[best], float(by)
        return names, scores


def fit_language_model(passages: list[tuple[str, str]], landmarks: int = 300, penalty: float = 1e-3) -> LanguageModel:
    """Kernel ridge regression of each language against the rest. The first ``landmarks``
    of ``passages`` (text, language) are the Nyström landmarks, so pass them mixed."""
    known = [(p, lang) for text, lang in passages if (p := gram_presence(text)) is not None]
    languages = sorted({lang for _, lang in known})
    if not known:
        return LanguageModel([], np.zeros((BUCKETS, 0), np.float32))
    unit = lambda rows: (m := np.array(rows, np.float32)) / np.sqrt(m.sum(1, keepdims=True))
    marks = unit([p for p, _ in known[:landmarks]])
    kernel = np.vstack([unit([p for p, _ in known[i : i + ROWS_AT_ONCE]]) @ marks.T for i in range(0, len(known), ROWS_AT_ONCE)]).astype(float)
    wanted = np.array([[1.0 if lang == own else -1.0 for lang in languages] for _, own in known])
    among = kernel[: len(marks)]
    system = kernel.T @ kernel + penalty * len(known) * (among + 1e-6 * np.eye(len(marks)))
    return LanguageModel(languages, (marks.T @ np.linalg.solve(system, kernel.T @ wanted)).astype(np.float32))


def training_passages(labelled: DataFrame, per_language: int, longest: int) -> list[tuple[str, str]]:
    """About ``per_language`` documents of each language, one passage of each. Place and
    length (40 to ``longest`` characters) follow from the id's hash, so short texts are
    learnt too and the sample has a fixed size limit."""
    counts = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not counts:
        return []
    share = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, int(HASH_SPAN * min(1.0, per_language / n)))])
    draw = lambda salt: F.xxhash64("doc_id", F.lit(salt)).bitwiseAND(HASH_SPAN - 1)
    size = (40 + draw("size") % (longest - 39)).cast("int")
    start = (1 + draw("start") % F.greatest(F.length("text") - size + 1, F.lit(1))).cast("int")
    rows = labelled.where(draw("document") < share[F.col("lang")]).select("lang", draw("order").alias("place"), F.substring("text", start, size).alias("text"))
    return [(r["text"], r["lang"]) for r in sorted(rows.collect(), key=lambda r: (r["place"], r["lang"], r["text"]))]


def predict_languages(documents: DataFrame, per_language: int = 600, longest: int = 1500) -> DataFrame:
    """doc_id, held_out, lang_pred and score of every document.

    The model is fitted on passages of about ``per_language`` documents of each language,
    none of them held out; at most ``longest`` characters each. Predictions read whole
    texts and nothing else. Null texts and texts without a letter are ``und`` with score 0,
    and so is every text if no document has a language. Further columns are ignored."""
    rows = only(documents, doc_id="long", text="string", lang="string")
    model = fit_language_model(training_passages(rows.where(~held_out()).where("text is not null and lang is not null"), per_language, longest))
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def predictions(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            names, scores = shared.value.predict(batch["text"].tolist())
            yield pd.DataFrame({"doc_id": batch["doc_id"], "held_out": batch["held_out"], "lang_pred": names, "score": scores})

    return rows.select("doc_id", "text", held_out().alias("held_out")).mapInPandas(predictions, "doc_id long, held_out boolean, lang_pred string, score double")


def languages_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document."""
    return predict_languages(read_table(spark, tables_dir, "documents"))
