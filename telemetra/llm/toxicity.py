"""Toxicity by weak supervision.

Many weak voters look at a document: word lists of insults in several
languages, patterns of abuse, and word beginnings that the labelled rows
show far more often in toxic texts. A generative model of these votes, with an
unknown true label per document, estimates how often each voter is right and
which voters merely repeat each other, and so gives every training document a
posterior probability. A linear classifier over hashed words, word
beginnings and their repetition learns from those posteriors.

Every whole text is scored in passages of about PASSAGE words, and the strongest
decides. The more passages, the likelier one of them seems toxic by chance, so
what it takes grows with the logarithm of their number, at a rate fitted on the
clean training texts. Long harmless texts thus stay clean, and one abusive
passage in them still counts.

Learning uses a bounded sample of labelled rows; scoring sends the tasks one
weight per hashed feature (`1 << FEATURE_BITS` floats). Null and empty texts
have no features and get the score of the bias alone. Without labelled toxic
rows the word lists alone decide.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telemetra.llm.labelled import in_fold, positive_share, training_sample
from telemetra.llm.words import CHUNK_BYTES, WordSpans, grouped, split

FEATURE_BITS = 18
BEGINNINGS = (4, 5, 6, 7)
# A word or beginning that occurs this often is a feature of its own, numbered by flipping these bits.
REPEATED = {2: 0x15A5A, 3: 0x2A5A5}
PASSAGE = 1000

# Insults and slurs on character, by language. Each list is one voter per
# word, so that rare words do not hide behind common ones.
INSULTS = {
    "en": "idiot moron stupid imbecile loser scum trash worthless pathetic disgusting clown dumb jerk "
          "scumbag bastard asshole fool filthy vermin garbage",
    "de": "idiot dummkopf trottel arschloch vollidiot abschaum wertlos widerlich erbärmlich schwachkopf depp",
    "fr": "idiot imbécile crétin connard salaud ordure abruti minable pathétique débile bouffon",
    "es": "idiota imbécil estúpido basura asqueroso patético inútil cabrón payaso escoria tonto",
}
# Forms of address, threats and dismissals that mark abuse, each with a word
# that any match contains.
PATTERNS = [
    ("you", r"\byou(?:'re| are) (?:a|an|such|so|all|nothing)\b"),
    ("you", r"\b(?:nobody likes|i hate|we despise) you\b|\bkill yourself\b"),
    ("shut", r"\bshut (?:up|your)\b"),
    ("hell", r"\bgo to hell\b"),
    ("du bist", r"\bdu bist (?:ein|so)\b"),
    ("gueule", r"\bta gueule\b"),
    ("eres", r"\beres (?:un|una|tan)\b"),
]


def _features_of(spans: WordSpans, owner: np.ndarray) -> np.ndarray:
    """Distinct pairs of a word's owner and a feature, as one number each.

    Features are hashed words, their beginnings, and either one's repetition.
    """
    length = spans.end - spans.start
    keys = [(owner << FEATURE_BITS) | (spans.hashes() >> np.uint64(64 - FEATURE_BITS)).astype(np.int64)]
    for n in BEGINNINGS:
        long = length > n
        start = spans.start[long]
        part = spans.hashes(start, start + n) >> np.uint64(64 - FEATURE_BITS)
        keys.append((owner[long] << FEATURE_BITS) | part.astype(np.int64))
    found, count = np.unique(np.concatenate(keys), return_counts=True)
    return np.unique(np.concatenate([found, *(found[count >= least] ^ bits for least, bits in REPEATED.items())]))


def features(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashed features of each text: (text positions, feature numbers), sorted by text."""
    owners, found = [np.zeros(0, np.int32)], [np.zeros(0, np.int32)]
    for first, group in grouped(texts, CHUNK_BYTES):
        spans = WordSpans(group)
        keys = _features_of(spans, np.repeat(np.arange(len(group)), np.diff(spans.text_first_word)))
        owners.append((first + (keys >> FEATURE_BITS)).astype(np.int32))
        found.append((keys & ((1 << FEATURE_BITS) - 1)).astype(np.int32))
    return np.concatenate(owners), np.concatenate(found)


def strongest_passages(weights: np.ndarray, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Per text, the greatest sum of weights in one of its passages, and the number of passages."""
    parts, owner = split(texts)
    best, count = np.zeros(len(texts)), np.zeros(len(texts), np.int64)
    for first, group in grouped(parts, CHUNK_BYTES):
        spans = WordSpans(group)
        words = np.diff(spans.text_first_word)
        passages = np.maximum(1, np.round(words / PASSAGE).astype(np.int64))
        start = np.cumsum(passages) - passages
        place = np.arange(len(spans.start)) - np.repeat(spans.text_first_word[:-1], words)
        keys = _features_of(spans, np.repeat(start, words) + place * np.repeat(passages, words) // np.repeat(words, words))
        total = np.bincount(keys >> FEATURE_BITS, weights[keys & ((1 << FEATURE_BITS) - 1)], minlength=passages.sum())
        text = np.repeat(owner[first:first + len(group)], passages)
        np.maximum.at(best, text, total)
        np.add.at(count, text, 1)
    return best, count


def mined_voters(owner: np.ndarray, feature: np.ndarray, labels: np.ndarray, most: int = 400,
                 least_documents: int = 3, least_share: float = 0.6) -> np.ndarray:
    """Features that occur in at least `least_documents` toxic texts and mostly in those."""
    size = 1 << FEATURE_BITS
    toxic = np.bincount(feature, labels[owner], minlength=size)
    share = toxic / (np.bincount(feature, minlength=size) + 1.0)
    good = np.flatnonzero((toxic >= least_documents) & (share >= least_share))
    return good[np.argsort(-toxic[good], kind="stable")[:most]]


def lexicon_features() -> np.ndarray:
    """Feature of each listed insult: its whole word, or its beginning where it is longer than any we hash."""
    spans = WordSpans([" ".join(sorted({w for words in INSULTS.values() for w in words.split()}))])
    part = spans.hashes(spans.start, np.minimum(spans.end, spans.start + max(BEGINNINGS)))
    return np.unique((part >> np.uint64(64 - FEATURE_BITS)).astype(np.int64))


def votes(texts: list[str], owner: np.ndarray, feature: np.ndarray, mined: np.ndarray) -> np.ndarray:
    """Which voter fires on which text: one column per listed insult, mined feature and pattern."""
    voters = np.union1d(lexicon_features(), mined)
    place = np.full(1 << FEATURE_BITS, -1)
    place[voters] = np.arange(len(voters))
    fired = np.zeros((len(texts), len(voters) + len(PATTERNS)), dtype=bool)
    hit = place[feature] >= 0
    fired[owner[hit], place[feature[hit]]] = True
    lowered = [t.lower() for t in texts]
    for at, (word, pattern) in enumerate(PATTERNS, len(voters)):
        fired[:, at] = [word in t and re.search(pattern, t) is not None for t in lowered]
    return fired


def posterior_labels(fired: np.ndarray, labels: np.ndarray, rounds: int = 30) -> np.ndarray:
    """Probability that each text is toxic, from the votes and its (fallible) given label.

    Expectation-maximisation over the unknown true label. Each voter has a
    rate of firing on toxic and on clean texts. Voters that fire together
    beyond what the true label explains share one vote's weight between them.
    """
    keep = fired.any(0)
    seen = np.hstack([fired[:, keep], labels[:, None] > 0]).astype(float)
    given = seen.shape[1] - 1
    truth = np.clip(0.05 + 0.9 * labels, 0, 1)
    for _ in range(rounds):
        rates = [(w @ seen + 0.1) / (w.sum() + 1.0) for w in (1 - truth, truth)]
        rates = [np.clip(r, 1e-4, 1 - 1e-4) for r in rates]
        rest = seen - (np.outer(1 - truth, rates[0]) + np.outer(truth, rates[1]))
        spread = np.sqrt((rest ** 2).sum(0)) + 1e-9
        together = np.clip((rest.T @ rest) / np.outer(spread, spread), 0, 1)
        together[together < 0.1] = 0
        weight = 1 / np.maximum(together.sum(0), 1)
        weight[given] = 1
        odds = (seen * np.log(rates[1] / rates[0]) + (1 - seen) * np.log((1 - rates[1]) / (1 - rates[0]))) @ weight
        prior = np.clip(truth.mean(), 1e-3, 1 - 1e-3)
        updated = 1 / (1 + np.exp(-np.clip(odds + np.log(prior / (1 - prior)), -30, 30)))
        if np.abs(updated - truth).max() < 1e-4:
            break
        truth = updated
    return truth


def selected_weights(owner: np.ndarray, feature: np.ndarray, target: np.ndarray) -> tuple[np.ndarray, float]:
    """Weights and bias fitted twice: a strict fit picks the features, a lenient one weighs them in full."""
    weights, _ = linear_weights(owner, feature, target, sparsity=3e-4)
    picked = weights[feature] > 0
    return linear_weights(owner[picked], feature[picked], target, sparsity=1e-5)


def linear_weights(owner: np.ndarray, feature: np.ndarray, target: np.ndarray, sparsity: float,
                   steps: int = 600) -> tuple[np.ndarray, float]:
    """Logistic regression on the presence of features, by sparse proximal steps.

    Abuse is the presence of something, never its absence: weights are not
    negative, so a long harmless passage cannot outweigh an insult. Only
    features found in several texts and at least twice as often in toxic ones
    as the average take part.
    """
    size, n = 1 << FEATURE_BITS, max(1, len(target))
    share = float(np.clip(target.mean() if len(target) else 0.01, 1e-3, 1 - 1e-3))
    documents = np.bincount(feature, minlength=size)
    telling = np.bincount(feature, target[owner], minlength=size) >= documents * min(2 * share, (1 + share) / 2)
    often = np.flatnonzero(telling & (documents >= 3))
    place = np.full(size, -1)
    place[often] = np.arange(len(often))
    known = place[feature] >= 0
    rows, cols = owner[known], place[feature[known]]
    weight, bias = np.zeros(len(often)), np.log(share / (1 - share))
    total, bias_total = np.full(len(often), 1e-8), 1e-8
    for _ in range(steps):
        margin = np.bincount(rows, weight[cols], minlength=n)[:len(target)] + bias
        error = (1 / (1 + np.exp(-np.clip(margin, -30, 30))) - target) / n
        slope = np.bincount(cols, error[rows], minlength=len(often)) + sparsity
        total += slope ** 2
        bias_total += error.sum() ** 2
        weight = np.maximum(weight - 0.5 * slope / np.sqrt(total), 0)
        bias -= 0.1 * error.sum() / np.sqrt(bias_total)
    weights = np.zeros(size, np.float32)
    weights[often] = weight
    return weights, float(bias)


def chance_growth(margins: np.ndarray) -> float:
    """By how much the greatest margin of clean texts grows when their number grows e-fold.

    The upper tail of the margins is taken as exponential; this is its mean excess.
    """
    if not len(margins):
        return 0.0
    high = np.quantile(margins, 0.98)
    return float(np.mean(margins[margins >= high] - high))


def train(texts: list[str], labels: np.ndarray, share: float | None = None) -> tuple[np.ndarray, float, float]:
    """Weights, bias and chance growth of the classifier, from texts and their given labels.

    `share` is the true share of toxic texts, where the given ones hold more.
    Without any toxic example the listed insults alone decide.
    """
    if not labels.any():
        weights = np.zeros(1 << FEATURE_BITS, np.float32)
        weights[lexicon_features()] = 4
        return weights, -3.0, 0.0
    owner, feature = features(texts)
    fired = votes(texts, owner, feature, mined_voters(owner, feature, labels))
    target = posterior_labels(fired, labels.astype(float))
    weights, bias = selected_weights(owner, feature, target)
    if share and 0 < labels.mean() < 1:
        bias += np.log(share / (1 - share)) - np.log(labels.mean() / (1 - labels.mean()))
    # Chance is measured on texts that the weights in question weren't learned from.
    known = np.arange(len(texts)) % 2 == 0
    seen = known[owner]
    half, _ = selected_weights(owner[seen] // 2, feature[seen], target[known])
    margins = np.bincount(owner, half[feature], minlength=len(texts))
    return weights, float(bias), chance_growth(margins[(labels == 0) & ~known])


def scores(weights: np.ndarray, bias: float, growth: float, texts: list[str]) -> np.ndarray:
    """Probability of toxicity of each text."""
    best, count = strongest_passages(weights, texts)
    margin = best + bias - growth * np.log(np.maximum(count, 1))
    return 1 / (1 + np.exp(-np.clip(margin, -30, 30)))


def toxicity_scorer(docs: DataFrame, labels: DataFrame, held_out: tuple[int, int] = (3, 1),
                    most_rows: int = 6_000, longest: int = 6_000) -> Callable[[Column], Column]:
    """A column function giving a text's toxicity, learned from `labels` (doc_id, toxic).

    Learns from outside the held-out fold, given as (folds, fold), with at
    most `most_rows` texts of at most `longest` characters.
    """
    sample = training_sample(docs, labels, "toxic", held_out, most_rows, longest, rare=True)
    model = train(sample["text"].tolist(), sample["label"].to_numpy(), positive_share(labels, "toxic", held_out))

    @F.pandas_udf("double")
    def toxicity_score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(scores(*model, texts.fillna("").tolist()), dtype=float)
    return toxicity_score


def toxicity_scores(docs: DataFrame, labels: DataFrame, threshold: float = 0.7,
                    held_out: tuple[int, int] = (3, 1)) -> DataFrame:
    """Per row of `docs`: doc_id, held_out, score and predicted."""
    score = toxicity_scorer(docs, labels, held_out)
    return (docs.select("doc_id", in_fold(F.col("doc_id"), *held_out).alias("held_out"),
                        score(F.col("text")).alias("score"))
            .withColumn("predicted", (F.col("score") >= threshold).cast("int")))
