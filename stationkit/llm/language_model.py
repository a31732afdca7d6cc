"""Score documents with a gated recurrent language model.

The model predicts the class of the next word from all words before it; a
word's share within its class is its share of the training counts. So the
output softmax has few entries, and the probability of any word, known or
not, follows from counts over the whole corpus. Words are classed by the
documents they occur in, over all training documents. Tasks then train copies
of the network by truncated backpropagation, which are averaged again and
again until every training document was read. Documents are scored whole: the
state is carried from the first word to the end mark.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationkit.llm.common import chunks, dealt, partitions, row_key, stored
from stationkit.llm.windows import Batch, word_spans

CHUNK_BYTES = 2 << 20
#: Classes of words, two of them for the end mark and for rare and unknown words; units of state.
CLASSES, UNITS = 48, 24
END, OTHER = 0, 1
#: The most frequent words, which describe documents, and the numbers that a description has.
COMMON, TRAITS = 2_000, 16
#: Words with at least this share of all tokens shape the classes; the other frequent ones join the nearest.
SHAPING = 1 / 100_000
#: Words with at least this share of all tokens are known to every task; there can't be more than its inverse.
FREQUENT = 1 / 1_000_000
#: Steps that errors are carried back, and texts that a training step reads side by side.
STEPS, STREAMS = 16, 128
#: Tokens that a copy of the network reads at least before the copies are averaged.
ALONE = 250_000
#: Counts that a task gathers before it passes them on.
GATHERED = 1_000_000
END_HASH = np.uint64(0xE0D)


def _tokens(raws: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words and an end mark after each text, and each text's number of tokens."""
    hashes, _, sizes = Batch([r.lower() for r in raws]).words()  # of bytes: A-Z only
    ends = np.cumsum(sizes)
    return np.insert(hashes, ends, END_HASH), sizes + 1


# Corpus counts

def _count(shards: int):
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def passed_on() -> pd.DataFrame:
            hashes, which = np.unique(np.concatenate([h for h, _ in parts]), return_inverse=True)
            counts = np.bincount(which, np.concatenate([c for _, c in parts])).astype("<i8")
            return pd.DataFrame([(k, hashes[i].tobytes(), counts[i].tobytes()) for k, i in dealt(hashes, shards)],
                                columns=["shard", "words", "counts"])
        parts, held = [], 0
        for frame in frames:
            raws = [r or b"" for r in frame["_raw"]]
            for a, b in chunks(np.array([len(r) for r in raws]), CHUNK_BYTES):
                parts.append(np.unique(_tokens(raws[a:b])[0], return_counts=True))
                held += len(parts[-1][0])
                if held >= GATHERED:
                    yield passed_on()
                    parts, held = [], 0
        if parts:
            yield passed_on()
    return run


def _sum_counts(frame: pd.DataFrame) -> pd.DataFrame:
    words, which = np.unique(np.frombuffer(b"".join(frame["words"]), "<u8"), return_inverse=True)
    counts = np.zeros(len(words), "<i8")
    np.add.at(counts, which, np.frombuffer(b"".join(frame["counts"]), "<i8"))
    return pd.DataFrame({"shard": [int(frame["shard"].iloc[0])], "words": [words.tobytes()], "counts": [counts.tobytes()],
                         "n": [int(counts.sum())], "v": [len(words)]})


def _frequent(least: float):
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for words, counts in zip(frame["words"], frame["counts"]):
                counts = np.frombuffer(counts, "<i8")
                often = counts >= least
                yield pd.DataFrame({"word": np.frombuffer(words, "<i8")[often], "count": counts[often]})
    return run


# The network

def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


@dataclass
class Network:
    """A gated recurrent unit over word classes: input table, recurrent, output weights and output bias.

    The first two hold the parts of the reset gate, the hold gate and the new state side by side.
    """

    weights: list[np.ndarray]

    @classmethod
    def new(cls, shares: np.ndarray, seed: int = 0) -> Network:
        """Random weights. At first the output says what the classes' shares of the corpus say."""
        draw = np.random.default_rng(seed)
        shapes = [(3, CLASSES, UNITS), (3, UNITS, UNITS), (UNITS, CLASSES)]
        return cls([*[(draw.standard_normal(s) * 0.2).astype(np.float32) for s in shapes], np.log(shares).astype(np.float32)])

    def step(self, state: np.ndarray, own: np.ndarray) -> tuple[np.ndarray, tuple]:
        """The next state, one text a row. ``own`` is what the input table says of the last classes."""
        past = state @ self.weights[1]
        reset, hold = _sigmoid(own[:2] + past[:2])
        new = np.tanh(own[2] + reset * past[2])
        return new + hold * (state - new), (state, reset, hold, new, past[2])

    def chances(self, state: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Logits of the next class, their exponentials and the sum of these for each text."""
        out = np.clip(state @ self.weights[2] + self.weights[3], -80, 80)  # within the range of exp
        raised = np.exp(out)
        return out, raised, raised @ np.ones(CLASSES, np.float32)

    def gradients(self, state: np.ndarray, seen: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
        """Mean gradients over ``seen`` (steps + 1 rows of classes), and the state to carry on."""
        table, inner, outer, _ = self.weights
        own, goes_on = table[:, seen[:-1]], (seen[:-1] != END)[:, :, None].astype(np.float32)
        memory, states = [], []
        for t in range(len(seen) - 1):
            state, kept = self.step(state * goes_on[t], own[:, t])
            memory.append(kept)
            states.append(state)
        flat, targets = np.concatenate(states), seen[1:].ravel()
        _, wrong, total = self.chances(flat)
        wrong /= total[:, None]
        wrong[np.arange(len(targets)), targets] -= 1
        wrong /= len(targets)
        back = (wrong @ outer.T).reshape(len(states), -1, UNITS)
        before, reset, hold, new, past = map(np.stack, zip(*memory))
        by_new, by_hold, by_reset = (1 - hold) * (1 - new * new), (before - new) * hold * (1 - hold), past * reset * (1 - reset)
        errors = np.empty((3, *back.shape), np.float32)
        backwards = np.ascontiguousarray(inner.transpose(0, 2, 1))
        later = np.zeros_like(state)
        for t in range(len(states) - 1, -1, -1):
            error = back[t] + later
            to_new = error * by_new[t]
            errors[0, t], errors[1, t], errors[2, t] = to_new * by_reset[t], error * by_hold[t], to_new
            later = (errors[0, t] @ backwards[0] + errors[1, t] @ backwards[1] + (to_new * reset[t]) @ backwards[2]
                     + error * hold[t]) * goes_on[t]
        chosen = np.zeros((len(targets), CLASSES), np.float32)
        chosen[np.arange(len(targets)), seen[:-1].ravel()] = 1
        to_table = chosen.T @ errors.reshape(3, -1, UNITS)
        errors[2] *= reset
        return [to_table, before.reshape(-1, UNITS).T @ errors.reshape(3, -1, UNITS), flat.T @ wrong, wrong.sum(0)], state


class Trainer:
    """Adam over streams of classes, with the state carried from one window to the next."""

    def __init__(self, network: Network, rate: float):
        self.network, self.rate, self.time = network, rate, 0
        self.means = [np.zeros_like(w) for w in network.weights]
        self.squares = [np.zeros_like(w) for w in network.weights]

    def read(self, classes: np.ndarray) -> None:
        """Learn from texts laid end to end, each closed by an end mark."""
        streams = min(STREAMS, max(1, len(classes) // (2 * STEPS)))
        length = -(-(len(classes) + 1) // streams)
        # Each stream begins with the token before its first one. The last is filled up from the start.
        seen = np.resize(np.concatenate([[END], classes]), streams * length).reshape(streams, length).T
        seen = np.concatenate([seen, np.roll(seen[:1], -1, axis=1)])
        state = np.zeros((streams, UNITS), np.float32)
        for at in range(0, len(seen) - 1, STEPS):
            sums, state = self.network.gradients(state, seen[at:at + STEPS + 1])
            self.time += 1
            for w, g, m, s in zip(self.network.weights, sums, self.means, self.squares):
                m += 0.1 * (g - m)
                s += 0.01 * (g * g - s)
                w -= self.rate * (m / (1 - 0.9 ** self.time)) / (np.sqrt(s / (1 - 0.99 ** self.time)) + 1e-6)


# Classes of words

def _describe(words: np.ndarray, counts: np.ndarray, seed: int = 0):
    """Sum up for each frequent word which documents it occurs in, and how often it closes a sentence.

    A document is described by how far its common words depart from their
    shares of the corpus, projected to a few random directions.
    """
    common = np.argsort(-counts, kind="stable")[:COMMON]
    shares = counts[common] / counts.sum()
    table = np.zeros((len(words) + 1, TRAITS), np.float32)
    table[common] = np.random.default_rng(seed).standard_normal((len(common), TRAITS)) / np.sqrt(shares)[:, None]
    usual = (shares @ table[common]).astype(np.float32)

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = np.zeros((len(words), TRAITS + 1), np.float32)
        for frame in frames:
            raws = [r or b"" for r in frame["_raw"]]
            for a, b in chunks(np.array([len(r) for r in raws]), CHUNK_BYTES):
                batch = Batch([r.lower() for r in raws[a:b]])
                hashes, owner, sizes = batch.words()
                if not len(hashes):
                    continue
                at = np.minimum(np.searchsorted(words, hashes), len(words) - 1)
                at[words[at] != hashes] = len(words)
                told = np.zeros((len(sizes), TRAITS), np.float32)
                told[sizes > 0] = np.add.reduceat(table[at], (np.cumsum(sizes) - sizes)[sizes > 0])
                told -= sizes[:, None] * usual
                told /= np.linalg.norm(told, axis=1, keepdims=True) + 1e-6
                closing = np.isin(batch.data[word_spans(batch.data)[1] - 1], np.frombuffer(b".!?", np.uint8))
                order = np.argsort(at, kind="stable")
                order = order[:np.searchsorted(at[order], len(words))]
                if len(order):
                    met, first = np.unique(at[order], return_index=True)
                    sums[met, :TRAITS] += np.add.reduceat(told[owner[order]], first)
                    sums[met, TRAITS] += np.add.reduceat(closing[order].astype(np.float32), first)
        met = np.flatnonzero(sums.any(1))
        yield pd.DataFrame({"place": met, **{f"t{i}": sums[met, i] for i in range(TRAITS + 1)}})
    return run


def _nearest(traits: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.argmin((centres * centres).sum(1) - 2 * traits @ centres.T, axis=1)


def _centres(traits: np.ndarray, weights: np.ndarray, seed: int = 0) -> np.ndarray:
    """Centres of the word classes by k-means."""
    few = len(traits) < CLASSES - 2
    centres = traits[np.random.default_rng(seed).choice(len(traits), CLASSES - 2, replace=few)]
    for _ in range(12):
        near = _nearest(traits, centres)
        for k in np.unique(near):
            centres[k] = np.average(traits[near == k], 0, weights[near == k])
    return centres


def word_classes(training: DataFrame, words: np.ndarray, counts: np.ndarray, total: int) -> np.ndarray:
    """The class of each frequent word, from every training document it occurs in. ``words`` ascend.

    Tasks sum up what they know of a word, and the sums decide. Words met
    only once or twice stay with the unknown ones. Only the words that shape
    the classes come to the driver with their traits, at most ``1 / SHAPING``.
    """
    names = [f"t{i}" for i in range(TRAITS + 1)]
    sums = stored(training.select("_raw").mapInPandas(_describe(words, counts), "place int, " + ", ".join(f"{n} float" for n in names))
                  .groupBy("place").agg(*[F.sum(n).cast("float").alias(n) for n in names]), "word-traits")
    shaping = max(3, total * SHAPING)

    def means(frame: pd.DataFrame) -> np.ndarray:
        return frame[names].to_numpy(np.float32) / counts[frame["place"]][:, None].astype(np.float32) * np.float32([1] * TRAITS + [2])

    def chosen(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield frame[counts[frame["place"]] >= shaping]

    classes = np.full(len(words), OTHER)
    known = sums.mapInPandas(chosen, sums.schema).toPandas().sort_values("place")
    if len(known):
        centres = _centres(means(known), np.sqrt(counts[known["place"]]))

        def assign(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for frame in frames:
                yield pd.DataFrame({"place": frame["place"], "class": _nearest(means(frame), centres) + OTHER + 1})

        found = sums.mapInPandas(assign, "place int, class int").toPandas()
        classes[found["place"]] = found["class"]
    classes[counts < 3] = OTHER
    classes[words == END_HASH] = END
    return classes


@dataclass
class Model:
    """Everything a task needs to score: frequent words with counts and classes, class sizes and the network."""

    words: np.ndarray
    counts: np.ndarray
    classes: np.ndarray
    shares: np.ndarray
    network: Network

    def look_up(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Class and training count of each token; words that aren't frequent have no count here (-1)."""
        at = np.minimum(np.searchsorted(self.words, tokens), len(self.words) - 1)
        known = self.words[at] == tokens
        return np.where(known, self.classes[at], OTHER), np.where(known, self.counts[at], -1)

    def gains(self, classes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """For each text, log10 of how much likelier the network makes its classes than their shares do."""
        order = np.argsort(-sizes, kind="stable")
        begins, left = (np.cumsum(sizes) - sizes)[order], sizes[order]
        out = np.zeros(len(sizes))
        state = np.zeros((len(sizes), UNITS), np.float32)
        seen = np.full(len(sizes), END)
        usual = np.log(self.shares)
        table, active = self.network.weights[0], len(sizes)
        for t in range(int(left[0]) if len(left) else 0):
            while left[active - 1] <= t:
                active -= 1
            state, _ = self.network.step(state[:active], table[:, seen[:active]])
            seen = classes[begins[:active] + t]
            logits, _, total = self.network.chances(state)
            out[order[:active]] += logits[np.arange(active), seen] - np.log(total) - usual[seen]
        return out / np.log(10)


def _train(model: Model, rate: float, times: int):
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        trainer = Trainer(Network([w.copy() for w in model.network.weights]), rate)
        tokens = 0
        for frame in frames:
            raws = [r or b"" for r in frame["_raw"]]
            for a, b in chunks(np.array([len(r) for r in raws]), CHUNK_BYTES):
                classes = model.look_up(_tokens(raws[a:b])[0])[0]
                for _ in range(times):
                    trainer.read(classes)
                tokens += len(classes)
        if tokens:
            flat = np.concatenate([w.ravel() for w in trainer.network.weights]).astype(float) * tokens
            yield pd.DataFrame({"place": np.arange(len(flat)), "total": flat, "tokens": float(tokens)})
    return run


def _learn(training: DataFrame, model: Model, total: int) -> None:
    """Train the model's network on all documents of ``training``, each as often as any other.

    Tasks train copies, which are averaged after the first part of the
    documents and after each later part. Parts grow: while the weights are
    still raw, copies that go on alone for long would drift apart. A copy reads
    at least ``ALONE`` tokens, so a small corpus is one part that few tasks
    read, several times over.
    """
    cuts = [0.0, *[c for c in (1 / 64, 1 / 16, 1 / 4) if c * total >= ALONE], 1.0]
    times = int(np.clip(2 * ALONE // max(total, 1), 1, 30))
    place = F.pmod(F.xxhash64("_key"), F.lit(1 << 32)) / float(1 << 32)
    for low, high, rate in zip(cuts, cuts[1:], [0.01, 0.004, 0.002, 0.001]):
        part = training.where((place >= low) & (place < high)).select("_raw")
        averaged = (part.coalesce(max(1, int((high - low) * total / ALONE)))
                    .mapInPandas(_train(model, rate, times), "place int, total double, tokens double")
                    .groupBy("place").agg((F.sum("total") / F.sum("tokens")).alias("weight")).orderBy("place").toPandas())
        if len(averaged):
            ends = np.cumsum([w.size for w in model.network.weights])[:-1]
            model.network = Network([new.reshape(w.shape).astype(np.float32) for new, w in
                                     zip(np.split(averaged["weight"].to_numpy(), ends), model.network.weights)])


def _score(model: Model):
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """What the model alone tells of each document, and the hashes of its words that aren't frequent."""
        chunk = TaskContext.get().partitionId() << 32
        for frame in frames:
            raws = [r or b"" for r in frame["_raw"]]
            parts, read = [], []
            for a, b in chunks(np.array([len(r) for r in raws]), CHUNK_BYTES):
                tokens, sizes = _tokens(raws[a:b])
                classes, counts = model.look_up(tokens)
                read.append(classes.astype(np.uint8))
                begins = np.cumsum(sizes) - sizes
                rare = tokens[counts < 0].astype("<u8").tobytes()
                ends = 8 * np.cumsum(np.add.reduceat((counts < 0).astype(np.int64), begins))
                part = frame.iloc[a:b]
                parts.append(pd.DataFrame({
                    "chunk": chunk, "doc_id": part["doc_id"].to_numpy(), "held_out": part["held_out"].to_numpy(),
                    "n_tokens": sizes, "known": np.add.reduceat((counts > 0).astype(np.int64), begins),
                    "logs": np.add.reduceat(np.where(counts > 0, np.log10(np.maximum(counts, 0) + 1), 0), begins),
                    "rare": [rare[i:j] for i, j in zip([0, *ends.tolist()], ends.tolist())]}))
                chunk += 1
            if parts:  # The network reads all of the frame's texts side by side, as few texts a step take as long as many.
                gains = model.gains(np.concatenate(read), np.concatenate([p["n_tokens"] for p in parts]))
                for part, own in zip(parts, np.split(gains, np.cumsum([len(p) for p in parts])[:-1])):
                    yield part.assign(gain=own)
    return run


def _ask(shards: int):
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """The distinct rare words of each chunk of documents, dealt to the shards of the corpus counts."""
        for frame in frames:
            for chunk, rare in frame.groupby("chunk")["rare"]:
                words = np.unique(np.frombuffer(b"".join(rare), "<u8"))
                yield pd.DataFrame([(k, chunk, words[i].tobytes()) for k, i in dealt(words, shards)],
                                   columns=["shard", "chunk", "words"])
    return run


def _answer(asked: pd.DataFrame, index: pd.DataFrame) -> pd.DataFrame:
    """The training counts of one shard's words, for each chunk that asked."""
    out = []
    if len(index):
        known, counts = np.frombuffer(index["words"].iloc[0], "<u8"), np.frombuffer(index["counts"].iloc[0], "<i8")
        for chunk, words in zip(asked["chunk"], asked["words"]):
            words = np.frombuffer(words, "<u8")
            at = np.minimum(np.searchsorted(known, words), len(known) - 1)
            met = known[at] == words
            out.append((chunk, words[met].tobytes(), counts[at[met]].tobytes()))
    return pd.DataFrame(out, columns=["chunk", "words", "counts"])


def _add_rare(docs: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
    """One chunk's documents, with their rare words added to ``known`` and ``logs``."""
    words, counts = np.frombuffer(b"".join(answers["words"]), "<u8"), np.frombuffer(b"".join(answers["counts"]), "<i8")
    if len(words):
        order = np.argsort(words)
        words, counts = words[order], counts[order]
        tokens = np.frombuffer(b"".join(docs["rare"]), "<u8")
        owner = np.repeat(np.arange(len(docs)), [len(r) // 8 for r in docs["rare"]])
        at = np.minimum(np.searchsorted(words, tokens), len(words) - 1)
        met = words[at] == tokens
        docs["known"] += np.bincount(owner[met], minlength=len(docs))
        docs["logs"] += np.bincount(owner[met], np.log10(counts[at[met]] + 1), len(docs))
    return docs.drop(columns=["chunk", "rare"])


def score_documents(docs: DataFrame, held_out: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Log10 probabilities of every whole text of ``docs``, learned from rows that aren't ``held_out``.

    Tokens are runs of anything but ASCII white space, with A-Z lower-cased,
    and an end mark. Returns ``doc_id, held_out, n_tokens, n_known``
    (tokens met in training), ``train_tokens, base_score`` (each token by its
    training count plus one) and ``score`` (by the network). A null text is
    empty and holds the end mark alone. If all rows are held out, the scores
    come from an untrained model.
    """
    rows = docs.select(row_key(id_col, text_col).alias("_key"), F.col(text_col).cast("binary").alias("_raw"),
                       # As text: pandas would turn integers with nulls among them into floats.
                       F.col(id_col).cast("string").alias("doc_id"), F.coalesce(held_out, F.lit(False)).alias("held_out"))
    training, shards = rows.where(~F.col("held_out")), partitions(docs)
    index = stored(training.select("_raw").mapInPandas(_count(shards), "shard int, words binary, counts binary")
                   .groupBy("shard").applyInPandas(_sum_counts, "shard int, words binary, counts binary, n long, v long"),
                   "word-counts")
    total, distinct = (x or 0 for x in index.agg(F.sum("n"), F.sum("v")).first())
    whole = total + distinct + 1
    often = index.select("words", "counts").mapInPandas(_frequent(total * FREQUENT), "word long, count long").toPandas()
    often = often.iloc[np.argsort(often["word"].to_numpy(np.int64).view(np.uint64))]
    words, counts = often["word"].to_numpy(np.int64).view(np.uint64), often["count"].to_numpy(np.int64)

    if len(words):
        classes = word_classes(training, words, counts, total)
    else:
        words, counts, classes = np.array([END_HASH]), np.array([0]), np.array([END])
    mass = np.bincount(classes, counts + 1, CLASSES)
    mass[OTHER] += whole - mass.sum()
    # A class that no training word fell into keeps a negligible share.
    shares = np.maximum(mass / whole, 1e-12)
    model = Model(words, counts, classes, shares, Network.new(shares))
    _learn(training, model, total)

    columns = "doc_id string, held_out boolean, n_tokens long, known long, logs double, gain double"
    scored = stored(rows.mapInPandas(_score(model), f"chunk long, {columns}, rare binary"), "token-scores")
    answers = (scored.select("chunk", "rare").mapInPandas(_ask(shards), "shard int, chunk long, words binary")
               .groupBy("shard").cogroup(index.select("shard", "words", "counts").groupBy("shard"))
               .applyInPandas(_answer, "chunk long, words binary, counts binary"))
    whole_texts = scored.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInPandas(_add_rare, columns)
    base = F.col("logs") - F.col("n_tokens") * float(np.log10(whole))
    return whole_texts.select(
        F.col("doc_id").cast("long").alias("doc_id"), "held_out", "n_tokens", F.col("known").alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"), base.alias("base_score"), (base + F.col("gain")).alias("score"))
