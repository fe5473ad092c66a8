"""Language identification in two steps: language family, then language.

Linear support vector machines, one for each pair of families and one for each
pair of languages within a family, look at the hashed byte trigrams of the
whole text. Each machine is fitted in a task of its own on a bounded sample.
"""

from __future__ import annotations

import re
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lmkit.llm.near_duplicates import LOWER
from lmkit.llm.text_arrays import Texts, blocks
from lmkit.runtime import ship_package

#: Language families by ISO 639-1 code. A language that is not listed is a family of its own.
FAMILIES = {
    "germanic": "en de nl sv da no nb nn is af fy lb yi",
    "romance": "fr es it pt ro ca gl oc",
    "slavic": "ru uk be pl cs sk sl hr sr bs bg mk",
    "baltic": "lt lv",
    "uralic": "fi et hu",
    "turkic": "tr az kk ky uz tk tt",
    "indic": "hi bn ur pa gu mr ne si",
    "dravidian": "ta te kn ml",
    "semitic": "ar he mt am",
}
FAMILY_OF = {language: family for family, languages in FAMILIES.items() for language in languages.split()}
FEATURES = 4096
#: Texts turned into dense vectors at once; each takes some 64 KB on the way.
ROWS_AT_ONCE = 256
_WORD_CHARACTER = re.compile(r"[^\W\d_]")


def has_letter(text: str) -> bool:
    """Whether a character is a letter. Signs that only stand for numbers, as \u00bd and \u2460, are none."""
    return any(found[0].isalpha() for found in _WORD_CHARACTER.finditer(text))


def features(texts: Texts) -> np.ndarray:
    """One unit vector per text: square roots of its byte-trigram frequencies."""
    data = LOWER[texts.data].astype(np.uint32)
    owner = np.repeat(np.arange(len(texts)), np.diff(texts.offsets))
    grams = (data[:-2] << 16 | data[1:-1] << 8 | data[2:]) * np.uint32(0x9E3779B1) >> np.uint32(20) if len(data) > 2 else data[:0]
    inside = owner[: len(grams)] == owner[2:] if len(grams) else np.zeros(0, bool)
    counts = np.bincount(owner[: len(grams)][inside] * FEATURES + grams[inside], minlength=len(texts) * FEATURES)
    values = np.sqrt(counts.astype(np.float32)).reshape(len(texts), FEATURES)
    return values / np.maximum(np.linalg.norm(values, axis=1, keepdims=True), 1e-9)


def fit_svm(x: np.ndarray, positive: np.ndarray, cost: float = 10.0, passes: int = 12) -> np.ndarray:
    """Weights and bias of a linear SVM (squared hinge), by dual coordinate descent.
    Both classes weigh the same in total."""
    x = np.hstack([x, np.ones((len(x), 1), np.float32)]).astype(np.float64)
    y = np.where(positive, 1.0, -1.0)
    share = np.where(positive, positive.mean(), 1 - positive.mean())
    softness = share / cost
    norms, alpha, w = (x * x).sum(1) + softness, np.zeros(len(x)), np.zeros(x.shape[1])
    order = np.random.default_rng(0)
    for _ in range(passes):
        for i in order.permutation(len(x)):
            gradient = y[i] * (x[i] @ w) - 1 + softness[i] * alpha[i]
            new = max(alpha[i] - gradient / norms[i], 0.0)
            if new != alpha[i]:
                w += (new - alpha[i]) * y[i] * x[i]
                alpha[i] = new
    return w


def train(labelled: DataFrame, rows_per_language: int = 800) -> dict:
    """Fit the machines on ``labelled`` (text, lang).

    Rows with a null text or language are ignored. Per language about
    ``rows_per_language`` rows are drawn at random; this bounds the sample.
    Returns ``{"languages": [...], "machines": {(a, b): weights}}``, where a
    and b name two families or two languages of one family.
    """
    spark = labelled.sparkSession
    ship_package(spark)
    labelled = labelled.select(F.col("lang").cast("string").alias("lang"), F.col("text").cast("string").alias("text"))
    sizes = {row["lang"]: row["count"] for row in labelled.where("lang is not null").groupBy("lang").count().collect()}
    languages = sorted(sizes)
    families = sorted({FAMILY_OF.get(language, language) for language in languages})
    pairs = [("family", *pair) for pair in combinations(families, 2)]
    pairs += [
        ("lang", a, b) for a, b in combinations(languages, 2) if FAMILY_OF.get(a, a) == FAMILY_OF.get(b, b)
    ]
    if not pairs:
        return {"languages": languages, "machines": {}}
    sides = {
        language: [
            (number, (FAMILY_OF.get(language, language) if kind == "family" else language) == a)
            for number, (kind, a, b) in enumerate(pairs)
            if (FAMILY_OF.get(language, language) if kind == "family" else language) in (a, b)
        ]
        for language in languages
    }

    def rows_for(batches):
        for rows, texts in blocks(batches, "text", most_rows=ROWS_AT_ONCE):
            vectors = features(texts)
            out = [
                (number, positive, vectors[i].tobytes())
                for i, language in enumerate(rows.column(0).to_pylist())
                for number, positive in sides[language]
            ]
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out)], names=["pair", "positive", "x"])

    def fit(group: pa.Table) -> pa.Table:
        # Rows arrive in any order; sorted, the same sample gives the same machine.
        group = group.sort_by([("positive", "ascending"), ("x", "ascending")])
        x = np.frombuffer(b"".join(group["x"].to_pylist()), np.float32).reshape(-1, FEATURES)
        weights = fit_svm(x, group["positive"].to_numpy())
        return pa.table({"pair": group["pair"][:1], "weights": [weights.tolist()]})

    chosen = labelled.where("text is not null").sampleBy(
        "lang", {language: min(1.0, rows_per_language / n) for language, n in sizes.items()}, seed=1
    )
    fitted = (
        chosen.mapInArrow(rows_for, "pair long, positive boolean, x binary")
        .groupBy("pair")
        .applyInArrow(fit, "pair long, weights array<double>")
        .collect()
    )
    return {"languages": languages, "machines": {pairs[row["pair"]]: np.array(row["weights"]) for row in fitted}}


def without_numbers(texts: Texts) -> Texts:
    """The texts without words that hold a digit (numbers, addresses, keys): they are of no language."""
    starts, ends, owner = texts.words()
    digits = np.concatenate([[0], np.cumsum((texts.data >= ord("0")) & (texts.data <= ord("9")))])
    odd = digits[ends] > digits[starts]
    n = len(texts.data) + 1
    last = np.minimum(ends + 1, texts.offsets[owner + 1])
    keep = np.cumsum(np.bincount(starts[odd], minlength=n) - np.bincount(last[odd], minlength=n))[:-1] == 0
    return Texts(texts.data[keep], np.concatenate([[0], np.cumsum(texts.count(keep))]))


def learn_usual_texts(labelled: DataFrame, model: dict, rows_per_language: int = 800) -> dict:
    """``model`` (of :func:`train`), able to tell texts unlike every language of ``labelled``.

    Per language, two thirds of a sample give the log frequencies of its
    trigrams; the typical mean of these over a text is measured on the other
    third. The least that still counts as the language is halfway from there
    to a text of evenly drawn trigrams. A language with a single text has no
    such limit: all that is told as that language stays.
    """
    ship_package(labelled.sparkSession)
    labelled = labelled.select(F.col("lang").cast("string").alias("lang"), F.col("text").cast("string").alias("text")).dropna()
    sizes = {row["lang"]: row["count"] for row in labelled.groupBy("lang").count().collect()}

    def vectors(batches):
        for rows, texts in blocks(batches, "text", most_rows=ROWS_AT_ONCE):
            yield pa.RecordBatch.from_arrays([rows.column(0), pa.array([x.tobytes() for x in features(without_numbers(texts))], pa.binary())], names=["lang", "x"])

    def measure(group: pa.Table) -> pa.Table:
        # Copies of a text must not stand on both sides.
        distinct = sorted(set(group["x"].to_pylist()))
        shares = np.square(np.frombuffer(b"".join(distinct), np.float32).reshape(-1, FEATURES))
        held_out = np.arange(len(shares)) % 3 == 1
        usual = np.log(0.99 * shares[~held_out].mean(0) + 0.01 / FEATURES)
        least = (np.median(shares[held_out] @ usual) + usual.mean()) / 2 if held_out.any() else np.inf
        return pa.table({"lang": group["lang"][:1], "usual": [usual.tolist()], "least": [float(least)]})

    chosen = labelled.sampleBy("lang", {language: min(1.0, rows_per_language / n) for language, n in sizes.items()}, seed=2)
    measured = (
        chosen.mapInArrow(vectors, "lang string, x binary")
        .groupBy("lang")
        .applyInArrow(measure, "lang string, usual array<double>, least double")
        .collect()
    )
    return model | {"usual": {row["lang"]: (np.array(row["usual"], np.float32), row["least"]) for row in measured}}


def _unlike_all(texts: Texts, names: np.ndarray, usual: dict) -> np.ndarray:
    shares, like = np.square(features(without_numbers(texts))), np.zeros(len(texts), bool)
    for language, (frequencies, least) in usual.items():
        like |= (names == language) if np.isinf(least) else shares @ frequencies >= least
    return ~like


def _choose(kind: str, names: list[str], scores: dict, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Per text, the name that wins most of its pairs (then by margin) and the
    probability of its closest win."""
    wins, least = np.zeros((n, len(names))), np.ones((n, len(names)))
    for (i, a), (j, b) in combinations(enumerate(names), 2):
        chance = 1 / (1 + np.exp(-3 * np.clip(scores.get((kind, a, b), np.zeros(n)), -50, 50)))
        wins[:, i] += (chance > 0.5) + chance / len(names)
        wins[:, j] += (chance <= 0.5) + (1 - chance) / len(names)
        least[:, i] = np.minimum(least[:, i], chance)
        least[:, j] = np.minimum(least[:, j], 1 - chance)
    best = wins.argmax(1)
    return best, least[np.arange(n), best]


def predict(texts: Texts, model: dict) -> tuple[np.ndarray, np.ndarray]:
    languages = model["languages"]
    names, score = np.full(len(texts), "und", object), np.zeros(len(texts))
    letters = [has_letter(texts.text(i).decode("utf-8", "replace")) for i in range(len(texts))]
    if not languages or not any(letters):
        return names, score
    x = features(texts)
    scores = {pair: x @ w[:-1].astype(np.float32) + w[-1] for pair, w in model["machines"].items()}
    families = sorted({FAMILY_OF.get(language, language) for language in languages})
    family, family_score = _choose("family", families, scores, len(texts))
    for i, name in enumerate(families):
        members = [language for language in languages if FAMILY_OF.get(language, language) == name]
        best, own = _choose("lang", members, scores, len(texts))
        here = (family == i) & np.array(letters)
        names[here] = np.array(members, object)[best[here]]
        score[here] = (family_score * own)[here]
    if model.get("usual"):
        unlike = _unlike_all(texts, names, model["usual"])
        names[unlike], score[unlike] = "und", 0
    return names, score


def identify_language(docs: DataFrame, model: dict) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1) to ``docs`` by its ``text`` alone.

    ``und`` with score 0 stands for a null text, a text without a letter, a
    model without languages, or, if the model has learned usual texts, a text
    unlike all of them. Other columns pass through, repeated rows too.
    """
    ship_package(docs.sparkSession)
    docs = docs.drop("lang_pred", "score").withColumn("text", F.col("text").cast("string"))
    model = docs.sparkSession.sparkContext.broadcast(model)

    def identify(batches):
        for rows, texts in blocks(batches, "text", most_rows=ROWS_AT_ONCE):
            names, score = predict(texts, model.value)
            yield pa.RecordBatch.from_arrays(
                rows.columns + [pa.array(names, pa.string()), pa.array(score)], names=rows.schema.names + ["lang_pred", "score"]
            )

    return docs.mapInArrow(identify, StructType(docs.schema.fields + StructType.fromDDL("lang_pred string, score double").fields))
