"""Language of texts, from averaged embeddings of hashed subwords.

A subword is a run of two to four characters of a word in lower case, with the word's ends as
characters of their own. Each is hashed to a row of an embedding table; the mean over a whole
text goes through one linear layer and a softmax. Both are fitted with numpy by stochastic
gradient descent on a bounded sample. Texts kept out of the fit then set a temperature, so that
scores are honest probabilities, and the score below which a prediction is not to be trusted.
Subwords that no fitted text has count as zero, so text in an unknown language or script scores low.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.common import once_per_worker, read_table
from tidemark.llm.piece_codec import in_blocks

#: Texts fitted on, about equally many of each language, and languages, the most frequent first.
SAMPLE_TEXTS, MOST_LANGUAGES = 2000, 200
UNKNOWN = "und"
SUBWORD_SIZES = (2, 3, 4)
TABLE_BITS, DIMENSIONS = 17, 16
EPOCHS, RATE = 8, 2.0
#: Share of accepted predictions that shall be right, and subwords of the texts it is measured on.
RIGHT, DRAWN = 0.99, (32, 128, 512)
#: Characters whose subwords are looked up at a time.
WINDOW = 250_000


@once_per_worker
def letters_in_lower_case() -> np.ndarray:
    """For each code point its lower case if it is a letter, else 0."""
    table = np.zeros(0x110000, np.uint32)
    for code in range(0x110000):
        char = chr(code)
        if char.isalpha():
            table[code] = ord(char.lower()[0])
    return table


def subwords(texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Hashed subwords of the texts, in parts: the number of each one's text, ascending, and its row."""
    # Every text has a line break before it, so no subword reaches from one into the next.
    flat = np.frombuffer("".join(f"\n{t}" for t in [*texts, "\n\n\n"]).encode("utf-32-le"), np.uint32)
    starts = np.cumsum([0, *[len(t) + 1 for t in texts]])
    longest = max(SUBWORD_SIZES)
    for at in range(0, int(starts[-1]), WINDOW):
        chars = letters_in_lower_case()[flat[at : at + WINDOW + longest - 1]]
        count = min(WINDOW, int(starts[-1]) - at)
        inside = np.ones(count, bool)  # whether all characters but the first and last are letters
        code = chars[:count].copy()
        for size in range(2, longest + 1):
            if size > 2:
                inside &= chars[size - 2 : size - 2 + count] > 0
            last = chars[size - 1 : size - 1 + count]
            code = code * np.uint32(0x01000193) + last + np.uint32(size)
            if size in SUBWORD_SIZES:
                place = np.flatnonzero(inside & ((chars[:count] > 0) | (last > 0)) if size == 2 else inside)
                mixed = code[place] * np.uint32(0x9E3779B1)
                yield np.searchsorted(starts, place + at, "right") - 1, mixed >> np.uint32(32 - TABLE_BITS)


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]
    embeddings: np.ndarray
    layer: np.ndarray
    temperature: float = 1.0
    least_score: float = 0.0

    def logits(self, texts: list[str]) -> np.ndarray:
        """Logits of each text and language; nan for a text without letters."""
        sums, counts = np.zeros((len(texts), DIMENSIONS)), np.zeros(len(texts))
        for owner, rows in subwords(texts):
            if len(rows):
                first = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
                sums[owner[first]] += np.add.reduceat(self.embeddings[rows], first)
                counts += np.bincount(owner, minlength=len(texts))
        means = np.divide(sums, counts[:, None], where=counts[:, None] > 0, out=np.full_like(sums, np.nan))
        return means @ self.layer

    def predict(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Number of each text's likeliest language (-1 without letters), and its probability."""
        if not self.languages:
            return np.full(len(texts), -1), np.zeros(len(texts))
        scores = softmax(self.logits(texts) / self.temperature)
        known = ~np.isnan(scores[:, 0])
        return np.where(known, scores.argmax(axis=1), -1), np.where(known, scores.max(axis=1), 0.0)


def softmax(logits: np.ndarray) -> np.ndarray:
    powers = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return powers / powers.sum(axis=-1, keepdims=True)


def fit(texts: list[tuple[np.ndarray, np.ndarray]], language: np.ndarray, languages: tuple[str, ...]) -> LanguageModel:
    """Fit on four fifths of the texts (distinct subwords and their counts), calibrate on the rest."""
    rng = np.random.default_rng(0)
    embeddings = rng.uniform(-1, 1, (1 << TABLE_BITS, DIMENSIONS)).astype(np.float32) / DIMENSIONS
    layer = np.zeros((DIMENSIONS, len(languages)), np.float32)
    weights = [(counts / counts.sum()).astype(np.float32)[:, None] for _, counts in texts]
    kept_out = np.arange(len(texts)) % 5 == 4
    fitted = np.flatnonzero(~kept_out)
    steps, step = EPOCHS * len(fitted), 0
    for _ in range(EPOCHS):
        for i in rng.permutation(fitted):
            rows = texts[i][0]
            mean = (embeddings[rows] * weights[i]).sum(axis=0)
            error = softmax(mean @ layer)
            error[language[i]] -= 1
            rate = np.float32(RATE * (1 - step / steps))
            # The rows of a text share its gradient by their share in its mean, scaled up as these are tiny.
            embeddings[rows] -= rate * np.sqrt(weights[i]) * (layer @ error)
            layer -= rate * np.outer(mean, error)
            step += 1
    seen = np.zeros(1 << TABLE_BITS, bool)
    for i in fitted:
        seen[texts[i][0]] = True
    embeddings[~seen] = 0
    # Whole texts are too easy to calibrate on; a few subwords drawn from one stand for a short text.
    kept = np.flatnonzero(kept_out)
    if not len(kept):
        return LanguageModel(languages, embeddings, layer)
    drawn = [embeddings[rng.choice(texts[i][0], n, p=weights[i][:, 0] / weights[i].sum(dtype=float))] for i in kept for n in DRAWN]
    logits = np.stack([d.mean(axis=0) for d in drawn]) @ layer
    return LanguageModel(languages, embeddings, layer, *calibrated(logits, np.repeat(language[kept], len(DRAWN))))


def calibrated(logits: np.ndarray, truth: np.ndarray) -> tuple[float, float]:
    """The temperature, at least 1, under which the true languages are likeliest, and the least
    score, at least a half, from which on ``RIGHT`` of the predictions are right."""
    own = np.arange(len(truth))
    loss = lambda t: -np.log(np.maximum(softmax(logits / t)[own, truth], 1e-12)).mean()
    temperature = float(min(np.geomspace(1, 16, 41), key=loss))
    scores = softmax(logits / temperature)
    order = np.argsort(-scores.max(axis=1))
    right = np.cumsum((scores.argmax(axis=1) == truth)[order]) / (own + 1)
    if right[-1] >= RIGHT:
        return temperature, 0.5
    enough = np.flatnonzero(right >= RIGHT)
    return temperature, max(0.5, float(scores.max(axis=1)[order][enough[-1]])) if len(enough) else 1.0


def learn_from(doc_id: Column) -> Column:
    """Whether a row's language may be learnt from; the other third is held out."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 != 1, F.lit(False))


def train(docs: DataFrame) -> LanguageModel:
    """Fit on about ``SAMPLE_TEXTS`` texts, chosen per language by the hash of their id."""
    usable = docs.where(learn_from(F.col("doc_id")) & F.col("lang").isNotNull()).where("text != ''")
    counts = usable.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(MOST_LANGUAGES).collect()
    languages = tuple(sorted(r["lang"] for r in counts))
    if not languages:
        return LanguageModel((), np.zeros((0, DIMENSIONS)), np.zeros((DIMENSIONS, 0)))
    share = F.create_map(*[F.lit(x) for r in counts for x in (r["lang"], SAMPLE_TEXTS / len(counts) / r["count"])])
    place = F.pmod(F.xxhash64("doc_id", F.lit("language")), F.lit(1 << 30)) / (1 << 30)

    @F.pandas_udf("rows binary, counts binary")
    def features(text: pd.Series) -> pd.DataFrame:
        found = [np.unique(np.concatenate([r for _, r in subwords([t])]), return_counts=True) for t in text]
        return pd.DataFrame([(r.astype(np.int32).tobytes(), c.astype(np.int32).tobytes()) for r, c in found], columns=["rows", "counts"])

    # Repeated ids share a hash; the limit bounds what they could add.
    chosen = usable.where(place < share[F.col("lang")]).limit(2 * SAMPLE_TEXTS)
    found = chosen.select("doc_id", "lang", features("text").alias("f")).collect()
    found = sorted((r for r in found if r["f"]["rows"]), key=lambda r: (r["doc_id"], r["lang"]))
    texts = [tuple(np.frombuffer(x, np.int32) for x in r["f"]) for r in found]
    return fit(texts, np.array([languages.index(r["lang"]) for r in found], int), languages)


def language(text: Column, model: LanguageModel) -> Column:
    """Struct of the likeliest language, its probability, and whether to trust it."""

    @F.pandas_udf("lang_pred string, score double, accepted boolean")
    def of_batch(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        names = np.array([*model.languages, UNKNOWN], object)
        for texts in batches:
            found = [model.predict(block) for block in in_blocks([t or "" for t in texts], WINDOW)] or [([], [])]
            best, score = np.concatenate([b for b, _ in found]).astype(int), np.concatenate([s for _, s in found])
            yield pd.DataFrame({"lang_pred": names[best], "score": score, "accepted": (best >= 0) & (score >= model.least_score)})

    return of_batch(text)


def identify_languages(docs: DataFrame, model: LanguageModel | None = None) -> DataFrame:
    """Per row of ``docs`` (``doc_id``, ``text``, ``lang``): ``held_out`` from learning,
    ``lang_pred``, its ``score`` and whether it is ``accepted``.

    ``lang`` is only learnt from, and not needed if a model is given. A text that is null or has
    no letter is ``und`` with score 0, as is every text if no language could be learnt. Repeated
    rows are judged each; other columns are ignored.
    """
    return docs.select(
        "doc_id",
        (~learn_from(F.col("doc_id"))).alias("held_out"),
        language(F.col("text"), model or train(docs)).alias("_l"),
    ).select("doc_id", "held_out", "_l.*")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document."""
    return identify_languages(read_table(spark, folder, "documents"))
