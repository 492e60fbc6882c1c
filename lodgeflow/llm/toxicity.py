"""Toxicity: a support vector machine over a gapped subsequence kernel.

Two words are alike by the letter triples they share in order, letters in
between allowed at a discount, so an insult with letters slipped in stays close
to the plain one. Marks between letters are dropped and letters written one by
one are joined first. The kernel is approximated by its values against
landmark words (Nyström), and a linear machine is trained on those.

The trained machine is a weighted sum of kernels, and the kernel is a sum over
letter triples. The weights therefore fold into one table with a weight per
triple, and a text is scored in one pass, however many landmarks there are. A
document is as toxic as its worst word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgeflow.llm.texts import map_texts, text_rows

#: Labelled documents of each kind to learn from, at most about, and their longest text in characters.
FIT_DOCS = 2500
FIT_CHARS = 10_000
LANDMARKS = 300
#: Characters of training texts that are looked at together.
PIECE_CHARS = 1_000_000
#: Letters in a row that words have in common if they are counted together.
STEM = 5
DECAY = 0.5
LETTERS = 64
#: Score of a text without words.
NO_WORDS = -2.0
#: Second and third letter of a triple, counted from the first.
STEPS = ((1, 2), (1, 3), (2, 3), (1, 4), (2, 4), (3, 4))

_CODES = np.zeros(256, np.uint8)
_CODES[97:123] = np.arange(1, 27)
_CODES[128:192] = 27 + np.arange(64) % 36  # the second byte tells accented letters apart
_CODES[[48, 49, 51, 52, 53, 55]] = _CODES[list(b"oieast")]  # digits written for letters
_SPACE = np.isin(np.arange(256), list(b" \t\n\r\x0b\x0c"))


def letters_and_words(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All letters of the texts as small numbers, where each word starts, and each word's text.

    Single letters in a row count as one word. Every text begins and ends with
    a word of no letters, left out here.
    """
    data = np.frombuffer("\n".join(texts).lower().encode(), np.uint8)
    sizes = np.array([len(text.lower().encode()) + 1 for text in texts])
    codes = _CODES[data]
    at = np.flatnonzero(codes)
    gaps = np.cumsum(_SPACE[data])[at]
    new = np.diff(gaps, prepend=-1) != 0
    owner = np.searchsorted(np.cumsum(sizes), at, side="right")
    starts = np.flatnonzero(new)
    single = np.diff(np.append(starts, len(at))) == 1
    text_of = owner[starts] if len(at) else starts
    joined = np.zeros(len(starts), bool)
    joined[1:] = single[1:] & single[:-1] & (text_of[1:] == text_of[:-1])
    return codes[at], starts[~joined], text_of[~joined]


def triples(letters: np.ndarray, starts: np.ndarray):
    """For each step: the places of triples within one word, their codes and their weight."""
    word = np.zeros(len(letters), np.int32)
    word[starts[1:]] = 1
    word = np.cumsum(word, dtype=np.int32)
    wide = letters.astype(np.int32)
    for middle, last in STEPS:
        inside = np.flatnonzero(word[last:] == word[: max(0, len(word) - last)])
        codes = (wide[inside] * LETTERS + wide[inside + middle]) * LETTERS + wide[inside + last]
        yield inside, codes, np.float32(DECAY ** (last - 2))


def word_scores(letters: np.ndarray, starts: np.ndarray, table: np.ndarray) -> np.ndarray:
    """The sum of the table over each word's triples, by the length of the word's own triple weights."""
    sums, norms = np.zeros(len(letters), np.float32), np.zeros(len(letters), np.float32)
    for places, codes, weight in triples(letters, starts):
        sums[places] += table[codes] * weight
        norms[places] += weight * weight
    if not len(starts):
        return np.zeros(0)
    return np.add.reduceat(sums, starts) / np.sqrt(np.maximum(np.add.reduceat(norms, starts), 1))


def worst_words(texts: list[str], table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The highest word score of each text and that word's number; -1 and a low score without words."""
    letters, starts, text_of = letters_and_words(texts)
    scores = word_scores(letters, starts, table)
    order = np.lexsort((-scores, text_of))
    found, first = np.unique(text_of[order], return_index=True)
    worst, which = np.full(len(texts), NO_WORDS), np.full(len(texts), -1)
    worst[found], which[found] = scores[order[first]], order[first]
    return worst, which


def distinct_words(letters: np.ndarray, starts: np.ndarray) -> list[bytes]:
    ends = np.append(starts[1:], len(letters))
    data = letters.tobytes()
    return [data[a:b] for a, b in zip(starts.tolist(), ends.tolist())]


def in_pieces(texts: list[str]) -> Iterator[tuple[int, list[str]]]:
    """Neighbouring texts of about ``PIECE_CHARS`` characters in all, with the number of the first."""
    first, size = 0, 0
    for number, text in enumerate(texts):
        size += len(text)
        if size >= PIECE_CHARS:
            yield first, texts[first : number + 1]
            first, size = number + 1, 0
    if first < len(texts):
        yield first, texts[first:]


def number_words(texts: list[str]) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """The distinct words in order; for each occurrence its word's number and its text's."""
    names: dict[bytes, int] = {}
    numbers, owners = [np.zeros(0, np.int32)], [np.zeros(0, np.int32)]
    for first, piece in in_pieces(texts):
        letters, starts, text_of = letters_and_words(piece)
        found = (names.setdefault(word, len(names)) for word in distinct_words(letters, starts))
        numbers.append(np.fromiter(found, np.int32, len(starts)))
        owners.append((text_of + first).astype(np.int32))
    kinds = sorted(names)
    place = np.empty(len(kinds), np.int32)
    place[[names[word] for word in kinds]] = np.arange(len(kinds))
    return kinds, place[np.concatenate(numbers)], np.concatenate(owners)


def tied_to_toxic(bad: np.ndarray, good: np.ndarray, share: float) -> np.ndarray:
    """Where ``bad`` of ``bad + good`` is too much for chance, given the ``share`` expected.

    A bound on the binomial tail, strict enough for one mistake in twenty
    searches whatever the number of rows, and at least five times the odds.
    """
    total = np.maximum(bad + good, 1)
    gain = bad * np.log(np.maximum(bad, 1) / (total * share)) + good * np.log(np.maximum(good, 1) / (total * (1 - share)))
    return (gain > np.log(20 * max(1, len(bad)))) & (bad * (1 - share) > 5 * share * good)


def toxic_seeds(words: list[bytes], bad: np.ndarray, good: np.ndarray) -> np.ndarray:
    """Which words are tied to toxic texts, by their own counts or by those of all words with the same stem."""
    share = (bad.sum() + 1) / (bad.sum() + good.sum() + 2)
    own = tied_to_toxic(bad, good, share)
    letters = np.frombuffer(b"".join(words), np.uint8).astype(np.int64)
    word = np.repeat(np.arange(len(words)), [len(w) for w in words])
    inside = np.flatnonzero(word[STEM - 1 :] == word[: max(0, len(word) - STEM + 1)])
    codes = sum((letters[inside + i] << 6 * i for i in range(STEM)), np.zeros(len(inside), np.int64))
    stems, number = np.unique(codes, return_inverse=True)
    counts = (np.bincount(number, kind[word[inside]], len(stems)) for kind in (bad, good))
    found = np.zeros(len(words), bool)
    found[word[inside[tied_to_toxic(*counts, share)[number]]]] = True
    return own | found & (bad * (1 - share) > 5 * share * good)


class Landmarks:
    """Kernel values of words against landmark words, and the way back from landmark weights to triples."""

    def __init__(self, words: list[bytes]) -> None:
        row, codes, weights = self.entries(words)
        self.codes, columns = np.unique(codes, return_inverse=True)
        self.vectors = np.zeros((len(self.codes) + 1, len(words)), np.float32)  # the last row is for all other triples
        np.add.at(self.vectors, (columns, row), weights)
        values, axes = np.linalg.eigh(self.kernel(words))
        kept = values > 1e-4 * values[-1]
        self.whiten = axes[:, kept] / np.sqrt(values[kept])

    @staticmethod
    def entries(words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        letters = np.frombuffer(b"".join(words), np.uint8)
        starts = np.cumsum([0, *map(len, words[:-1])])
        parts = [(p, c, np.full(len(c), w)) for p, c, w in triples(letters, starts)]
        places, codes, weights = (np.concatenate(part) for part in zip(*parts))
        row = np.searchsorted(starts, places, side="right") - 1
        norms = np.sqrt(np.maximum(np.bincount(row, weights * weights, len(words)), 1))
        return row, codes, (weights / norms[row]).astype(np.float32)

    def kernel(self, words: list[bytes]) -> np.ndarray:
        out = np.zeros((len(words), self.vectors.shape[1]), np.float32)
        for at in range(0, len(words), 200):
            row, codes, weights = self.entries(words[at : at + 200])
            column = np.minimum(np.searchsorted(self.codes, codes), len(self.codes) - 1)
            column[self.codes[column] != codes] = len(self.codes)
            order = np.argsort(row, kind="stable")
            rows, first = np.unique(row[order], return_index=True)
            if len(rows):
                out[at + rows] = np.add.reduceat(self.vectors[column[order]] * weights[order, None], first)
        return out

    def features(self, words: list[bytes]) -> np.ndarray:
        return self.kernel(words) @ self.whiten

    def table(self, weights: np.ndarray) -> np.ndarray:
        """One weight per triple, so that a word's triples add up to its machine score."""
        out = np.zeros(LETTERS**3, np.float32)
        out[self.codes] = self.vectors[:-1] @ (self.whiten @ weights)
        return out


def train_machine(rows: np.ndarray, signs: np.ndarray, weights: np.ndarray, penalty: float = 0.0003) -> np.ndarray:
    """Linear support vector machine with squared hinge loss, by Newton steps; the last weight is the offset."""
    rows = np.hstack([rows, np.ones((len(rows), 1))])
    machine = np.zeros(rows.shape[1])
    ridge = penalty * np.eye(len(machine))
    for _ in range(30):
        inside = signs * (rows @ machine) < 1
        part = rows[inside] * weights[inside, None]
        solved = np.linalg.solve(part.T @ rows[inside] / weights.sum() + ridge, part.T @ signs[inside] / weights.sum())
        if np.allclose(solved, machine, atol=1e-6):
            break
        machine = solved
    return machine


def calibrate(values: np.ndarray, toxic: np.ndarray, weights: np.ndarray) -> tuple[float, float]:
    """Slope and offset that turn worst-word scores into likelihoods (one-dimensional logistic regression)."""
    rows = np.stack([values, np.ones(len(values))], axis=1)
    line = np.zeros(2)
    for _ in range(50):
        chance = 1 / (1 + np.exp(-np.clip(rows @ line, -30, 30)))
        pull = rows.T @ (weights * (toxic - chance)) / weights.sum() - 1e-4 * line
        bend = (rows * (weights * chance * (1 - chance) / weights.sum())[:, None]).T @ rows + 1e-4 * np.eye(2)
        line += np.clip(np.linalg.solve(bend, pull), -5, 5)
    return float(line[0]), float(line[1])


def fit(texts: list[str], toxic: np.ndarray, clean_weight: float = 1.0) -> tuple[np.ndarray, float, float]:
    """The triple table, slope and offset learnt from labelled texts.

    A toxic text says only that some of its words are toxic. The search starts
    from words far more frequent in toxic texts than in clean ones; the
    machine then names the worst word of each text, toxic or clean, and is
    trained again on those too. A third of the texts is kept for the calibration.
    """
    kinds, number, text_of = number_words(texts)
    rng = np.random.default_rng(5)
    learn = np.ones(len(texts), bool)
    for flag in (0, 1):
        same = np.flatnonzero(toxic == flag)
        learn[rng.permutation(same)[: len(same) // 3]] = False
    # Counted once after each different word, so that copies of a text add nothing.
    after = number.astype(np.int64) * len(kinds) + np.roll(number, 1)
    bad, good = (
        np.bincount(np.unique(after[learn[text_of] & (toxic[text_of] == flag)]) // max(1, len(kinds)), minlength=len(kinds))
        for flag in (1, 0)
    )
    for flag, counts in ((1, bad), (0, good)):
        # Nor does a word that one text uses again and again.
        pairs = np.unique((number.astype(np.int64) * len(texts) + text_of)[learn[text_of] & (toxic[text_of] == flag)])
        np.minimum(counts, np.bincount(pairs // max(1, len(texts)), minlength=len(kinds)), out=counts)
    seeds = toxic_seeds(kinds, bad, good)
    strong, common = np.flatnonzero(seeds), np.flatnonzero((good > 0) & ~seeds)
    excess = np.where(seeds, bad, 0)
    marks = np.concatenate([np.argsort(-excess)[: LANDMARKS // 2], rng.permutation(common)[: LANDMARKS // 2]])
    worst = np.full(len(texts), -1)
    plain = rng.choice(common, min(len(common), 6000), replace=False) if len(common) else common
    hard = np.zeros(0, np.int64)
    for _ in range(5):
        named = worst[learn & (toxic == 1) & (worst >= 0)]
        positive = np.union1d(strong, named[good[named] == 0])  # what clean texts say too is not toxic
        hard = np.union1d(hard, np.setdiff1d(worst[learn & (toxic == 0) & (worst >= 0)], strong))
        chosen = np.concatenate([positive, hard, plain])
        signs = np.repeat([1.0, -1.0], [len(positive), len(hard) + len(plain)])
        # A toxic word counts by the texts it is in, so that many rare ones do not outweigh a few common ones.
        seen = np.maximum(excess[positive], 1)
        weights = np.append(seen / max(1, seen.sum()), np.full(len(hard) + len(plain), 1 / max(1, len(hard) + len(plain))))
        landmarks = Landmarks([kinds[i] for i in np.unique(marks)])
        machine = train_machine(landmarks.features([kinds[i] for i in chosen]), signs, weights * len(chosen))
        table = landmarks.table(machine[:-1])
        values, worst = np.full(len(texts), NO_WORDS), np.full(len(texts), -1)
        for first, piece in in_pieces(texts):
            scores, which = worst_words(piece, table)
            values[first : first + len(piece)] = scores
            found = np.flatnonzero(which >= 0)
            worst[first + found] = number[np.searchsorted(text_of, first) + which[found]]
        # Clean words that still look toxic become landmarks too, so that the next machine can tell them apart.
        clean = np.flatnonzero(learn & (toxic == 0) & (worst >= 0))
        marks = np.union1d(marks, worst[clean[np.argsort(-values[clean])]][: LANDMARKS // 2])
    weights = np.where(toxic == 1, 1.0, clean_weight)
    return table, *calibrate(values[~learn], toxic[~learn], weights[~learn])


def score_toxicity(docs: DataFrame, labels: DataFrame, train: Column, threshold: float = 0.3) -> DataFrame:
    """``(doc_id, score, predicted)`` for every document, learning ``labels.toxic`` where ``train`` holds.

    ``score`` is the likelihood that the text is toxic, ``predicted`` is 1 from
    ``threshold`` on. A null text counts as empty, and a text without letters
    scores as one without a bad word; null labels are ignored; repeated rows are
    each scored; rows without an id are left out. Unless both labels occur
    among the learnt rows, every score is the share of toxic ones (0 without any).

    At most about ``FIT_DOCS`` toxic and twice as many clean texts of up to
    ``FIT_CHARS`` characters are learnt from, chosen by hash.
    """
    rows = text_rows(docs)
    known = labels.where(F.col("toxic").isin(0, 1)).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    known = known.where(train)
    counts = {row["toxic"]: row["count"] for row in known.groupBy("toxic").count().collect()}
    bad, good = counts.get(1, 0), counts.get(0, 0)
    table, slope, offset = np.zeros(LETTERS**3, np.float32), 0.0, 0.0
    fixed = bad / max(1, bad + good)
    if bad and good:
        part = F.when(F.col("toxic") == 1, FIT_DOCS / bad).otherwise(2 * FIT_DOCS / good)
        chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < part * 1_000_000)
        sample = rows.where(F.length("text") <= FIT_CHARS).join(F.broadcast(chosen), "doc_id").toPandas()
        sample = sample.sort_values("doc_id", ignore_index=True)
        if sample["toxic"].nunique() == 2:
            toxic = sample["toxic"].to_numpy(float)
            weight = (good / bad) / ((1 - toxic).sum() / toxic.sum())
            table, slope, offset = fit(sample["text"].tolist(), toxic, weight)
            fixed = None

    def score(texts: list[str]) -> dict:
        if fixed is not None:
            return {"score": [fixed] * len(texts)}
        values, _ = worst_words(texts, table)
        return {"score": 1 / (1 + np.exp(-np.clip(slope * values + offset, -30, 30)))}

    scores = map_texts(rows, score, "score double")
    return scores.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
