"""Log-likelihood of whole documents under a gated recurrent language model.

Words become SYMBOLS symbols: each of the OWN commonest words is one, the others share ENDINGS
symbols by their last two characters.  The output is factored by classes of MEMBERS symbols.  A
gated recurrent network predicts the next class from all words before it, and the symbol by a
softmax inside that class.  A word too rare to be a symbol of its own takes its share of the
symbol by its smoothed count in the whole training text:

    P(word | before) = P(class | before) * P(symbol | class, before)
                       * (count + 1) / (sum of count + 1 over the symbol + 1)

The counts and the network cover every training document.  The documents are dealt to ROUNDS
rounds, whatever their number, and each is learned from once.  In each round tasks of about
TASK_WORDS words train copies of the network by truncated back-propagation, and the next round
starts from the mean of the copies.  Documents are scored in windows, and the network's state
carries over from one window to the next.

The COMMON commonest words' counts go to every task, which bounds their size; the counts
of all other words are joined.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadlake.llm.tokens import text_slices
from threadlake.session import new_output_dir
from threadlake.sources.sinks import materialize

OWN = 383
ENDINGS = 128
SYMBOLS = OWN + ENDINGS + 1
END = SYMBOLS - 1
MEMBERS = 32
CLASSES = SYMBOLS // MEMBERS
HIDDEN = 32
WINDOW = 32
ROUNDS = 8
TASK_WORDS = 500_000
# Texts side by side in one step of training, of STREAM_WORDS words or more each.
STREAMS = 64
STREAM_WORDS = 4_096
COMMON = 400_000
# The end of a document is counted under the hash of no word.
_END_WORD = int(pd.util.hash_array(np.array([""], dtype=object), categorize=False).view(np.int64)[0])


def split_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hashes and ending classes of the distinct words, word numbers in order, words per text."""
    lists = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
    numbered = lists.flatten().dictionary_encode()
    words = numbered.dictionary.to_numpy(zero_copy_only=False)
    codes = numbered.indices.to_numpy()
    owner = np.repeat(np.arange(len(texts)), np.diff(lists.offsets.to_numpy()))
    if len(words) == 0:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), codes, np.zeros(len(texts), np.int64)
    hashes = pd.util.hash_array(words, categorize=False).view(np.int64)
    ending = np.fromiter((zlib.crc32(w[-2:].encode("utf-8", "replace")) % ENDINGS for w in words),
                         np.int64, len(words))
    real = hashes[codes] != _END_WORD  # white space at an edge leaves an empty word
    return hashes, ending, codes[real], np.bincount(owner[real], minlength=len(texts))


def _count(batches):
    for batch in batches:
        for part in text_slices(batch):
            hashes, ending, codes, sizes = split_words(part.column("text"))
            n = np.bincount(codes, minlength=len(hashes))
            some = n > 0
            yield pa.RecordBatch.from_pydict({
                "word": pa.array(np.append(hashes[some], _END_WORD)),
                "ending": pa.array(np.append(ending[some], ENDINGS).astype(np.int32)),
                "n": pa.array(np.append(n[some], len(sizes)))})


def count_words(docs: DataFrame) -> DataFrame:
    """word (a hash), ending and n of every distinct word of ``text``, and of document ends."""
    return (docs.select("text").mapInArrow(_count, "word long, ending int, n long")
            .groupBy("word", "ending").agg(F.sum("n").alias("n")))


_SHAPES = ((SYMBOLS, 3 * HIDDEN), (HIDDEN, 3 * HIDDEN), (HIDDEN, CLASSES), (CLASSES, HIDDEN, MEMBERS),
           (CLASSES,), (CLASSES, MEMBERS))
_ENDS = np.cumsum([int(np.prod(shape)) for shape in _SHAPES])


@dataclass
class Network:
    """Gated recurrent unit over symbols; gates are update, reset, new state."""
    inputs: np.ndarray
    inner: np.ndarray
    output: np.ndarray
    members: np.ndarray
    bias: np.ndarray
    member_bias: np.ndarray

    @classmethod
    def over(cls, flat: np.ndarray) -> "Network":
        """The network whose weights lie one after another in ``flat``, without a copy."""
        return cls(*(part.reshape(shape) for part, shape in zip(np.split(flat, _ENDS[:-1]), _SHAPES)))

    def step(self, state: np.ndarray, given: np.ndarray):
        """The next state after words whose rows of ``inputs`` are ``given``; texts are columns in both."""
        inner = self.inner.T @ state
        gates = inner[:2 * HIDDEN] + given[:2 * HIDDEN]
        np.exp(np.negative(gates, out=gates), out=gates)
        gates += 1
        np.reciprocal(gates, out=gates)
        new = gates[HIDDEN:] * inner[2 * HIDDEN:]
        new += given[2 * HIDDEN:]
        np.tanh(new, out=new)
        after = state - new
        after *= gates[:HIDDEN]
        after += new
        return after, gates, new, inner[2 * HIDDEN:]

    def guess(self, states: np.ndarray, kinds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Unscaled logarithms for every class, and for the members of each row's class in ``kinds``.

        ``kinds`` ascends; the third result says where each class starts in it.
        """
        edges = np.searchsorted(kinds, np.arange(CLASSES + 1))
        classes = states @ self.output + _steady(self.output, self.bias)
        members, bias = np.empty((len(states), MEMBERS), np.float32), _steady(self.members, self.member_bias)
        for k in np.flatnonzero(np.diff(edges)):
            some = slice(edges[k], edges[k + 1])
            np.matmul(states[some], self.members[k], out=members[some])
            members[some] += bias[k]
        return classes, members, edges


def _steady(weights: np.ndarray, bias: np.ndarray) -> np.ndarray:
    """``bias`` less a constant that keeps exponents in range: states lie between -1 and 1."""
    most = (np.abs(weights).sum(axis=-2) + bias).max(axis=-1, keepdims=True)
    return bias - np.maximum(np.float32(0), most - np.float32(80))


def new_learner(seed: int = 3) -> np.ndarray:
    """Rows of random weights, and the running mean and mean square of their slopes."""
    learner = np.zeros((3, _ENDS[-1]), np.float32)
    learner[0, :_ENDS[3]] = np.random.default_rng(seed).standard_normal(_ENDS[3]) * 0.15
    return learner


def side_by_side(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The symbol before each word and the word's own, in up to STREAMS rows; -1 fills the last row.

    ``symbols`` has documents one after another, each ending with END.
    """
    rows = min(STREAMS, max(1, len(symbols) // STREAM_WORDS))
    length = -(-len(symbols) // rows)
    wanted = np.full(rows * length, -1)
    wanted[:len(symbols)] = symbols
    before = np.append(END, np.where(wanted < 0, END, wanted)[:-1])
    return before.reshape(rows, length), wanted.reshape(rows, length)


def train(learner: np.ndarray, steps: int, symbols: np.ndarray, rate: float = 0.015) -> int:
    """Fit ``learner`` in place to every word of ``symbols``; the steps made so far in all."""
    net = Network.over(learner[0])
    slopes_flat = np.zeros_like(learner[0])
    slopes = Network.over(slopes_flat)
    before_all, wanted_all = side_by_side(symbols)
    state = np.zeros((HIDDEN, len(before_all)), np.float32)
    for at in range(0, before_all.shape[1], WINDOW):
        words = before_all[:, at:at + WINDOW].T
        wanted = wanted_all[:, at:at + WINDOW].T.ravel()
        going = (words != END).astype(np.float32)  # a new document starts from nothing
        given = np.ascontiguousarray(net.inputs[words].transpose(0, 2, 1))
        shape = (len(words), HIDDEN, len(before_all))
        before, states, new, inner = (np.empty(shape, np.float32) for _ in range(4))
        gates = np.empty((len(words), 2 * HIDDEN, len(before_all)), np.float32)
        for t in range(len(words)):
            np.multiply(state, going[t], out=before[t])
            state, gates[t], new[t], inner[t] = net.step(before[t], given[t])
            states[t] = state
        real = wanted >= 0
        order = np.argsort((wanted * real // MEMBERS).astype(np.uint8), kind="stable")
        right, share = (wanted * real)[order], (real / np.float32(max(1, real.sum()))).astype(np.float32)[order]
        outer = states.transpose(0, 2, 1).reshape(-1, HIDDEN)[order]
        classes, members, edges = net.guess(outer, right // MEMBERS)
        for error, chosen in ((classes, right // MEMBERS), (members, right % MEMBERS)):
            np.exp(error, out=error)
            error *= (share / (error @ np.ones(error.shape[1], np.float32)))[:, None]
            error[np.arange(len(right)), chosen] -= share
        slopes_flat[:] = 0
        slopes.output[:], slopes.bias[:] = outer.T @ classes, classes.sum(axis=0)
        down = classes @ net.output.T
        for k in np.flatnonzero(np.diff(edges)):
            some = slice(edges[k], edges[k + 1])
            slopes.members[k], slopes.member_bias[k] = outer[some].T @ members[some], members[some].sum(axis=0)
            down[some] += members[some] @ net.members[k].T
        back = np.empty_like(down)
        back[order] = down
        back = np.ascontiguousarray(back.reshape(len(words), -1, HIDDEN).transpose(0, 2, 1))
        update, reset = gates[:, :HIDDEN], gates[:, HIDDEN:]
        # What a change of the state after a word means for its gates and its new state.
        by_new = (1 - update) * (1 - new * new)
        by_gates = np.concatenate([(before - new) * update * (1 - update), by_new * inner * reset * (1 - reset),
                                   by_new * reset], axis=1).reshape(len(words), 3, HIDDEN, -1)
        through = np.empty_like(by_gates)
        carried = np.zeros_like(state)
        for t in range(len(words) - 1, -1, -1):
            here = back[t]
            here += carried
            np.multiply(by_gates[t], here, out=through[t])
            carried = net.inner @ through[t].reshape(3 * HIDDEN, -1)
            carried += here * update[t]
            carried *= going[t]
        through = through.reshape(len(words), 3 * HIDDEN, -1).transpose(0, 2, 1).reshape(-1, 3 * HIDDEN)
        slopes.inner[:] = before.transpose(0, 2, 1).reshape(-1, HIDDEN).T @ through
        through[:, 2 * HIDDEN:] = (back * by_new).transpose(0, 2, 1).reshape(-1, HIDDEN)
        order = np.argsort(words.ravel().astype(np.uint16), kind="stable")
        met, first = np.unique(words.ravel()[order], return_index=True)
        slopes.inputs[met] = np.add.reduceat(through[order], first, axis=0)
        steps += 1
        weights, mean, square = learner
        mean += np.float32(0.1) * (slopes_flat - mean)
        square += np.float32(0.01) * (slopes_flat * slopes_flat - square)
        weights -= np.float32(rate / (1 - 0.9 ** steps)) * mean / (
            np.sqrt(square / np.float32(1 - 0.99 ** steps)) + np.float32(1e-8))
    return steps


def score_symbols(net: Network, symbols: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Natural log-probability of each document's symbols and its end, from its first word on.

    ``symbols`` has the documents one after another, each ending with END.
    """
    order = np.argsort(-sizes, kind="stable")
    first, left = (np.cumsum(sizes) - sizes)[order], sizes[order]
    out = np.zeros(len(sizes))
    state, word = np.zeros((HIDDEN, len(sizes)), np.float32), np.full(len(sizes), END)
    for at in range(0, int(left[0]) if len(left) else 0, WINDOW):
        states, rows, wanted = [], [], []
        for t in range(at, min(at + WINDOW, int(left[0]))):
            n = int(np.searchsorted(-left, -t, side="left"))  # documents longer than t
            state, *_ = net.step(state[:, :n], np.ascontiguousarray(net.inputs[word[:n]].T))
            word = symbols[first[:n] + t]
            states.append(state.T)
            rows.append(np.arange(n))
            wanted.append(word)
        wanted, rows, states = np.concatenate(wanted), np.concatenate(rows), np.concatenate(states)
        by_class = np.argsort((wanted // MEMBERS).astype(np.uint8), kind="stable")
        likely = np.zeros(len(rows))
        for k in range(0, len(rows), 4096):  # small enough to stay in the processor's cache
            some = by_class[k:k + 4096]
            right = wanted[some]
            classes, members, _ = net.guess(states[some], right // MEMBERS)
            for raw, chosen in ((classes, right // MEMBERS), (members, right % MEMBERS)):
                found = raw[np.arange(len(raw)), chosen]
                likely[some] += found - np.log(np.exp(raw, out=raw) @ np.ones(raw.shape[1], np.float32))
        out += np.bincount(rows, likely, minlength=len(out))
    result = np.empty(len(sizes))
    result[order] = out
    return result


@dataclass
class WordTable:
    """Counts of the common words, by ascending hash, and what each symbol holds in all."""
    words: np.ndarray
    counts: np.ndarray
    symbols: np.ndarray
    totals: np.ndarray

    def look_up(self, texts: pa.Array):
        """Symbol and count (-1: not common) of each word and end in order, hashes, and sizes."""
        hashes, ending, codes, sizes = split_words(texts)
        count, kind = np.full(len(hashes), -1, np.int64), ending.copy()
        if len(self.words) and len(hashes):
            at = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
            known = self.words[at] == hashes
            count[known], kind[known] = self.counts[at[known]], self.symbols[at[known]]
        ends = np.cumsum(sizes)
        ended = self.counts[self.words == _END_WORD]
        return (np.insert(kind[codes], ends, END), np.insert(count[codes], ends, ended[0] if len(ended) else 0),
                np.insert(hashes[codes], ends, _END_WORD), sizes + 1)


def _word_table(counts: DataFrame) -> WordTable:
    sizes = counts.groupBy(F.least("n", F.lit(100_000)).alias("n")).agg(F.count(F.lit(1)).alias("words"))
    least, held = 100_001, 0
    for row in sorted(sizes.collect(), reverse=True):
        held += row["words"]
        if held > COMMON:
            break
        least = row["n"]
    common = counts.where((F.col("n") >= least) | (F.col("word") == _END_WORD)).toPandas().sort_values("word")
    words, n = common["word"].to_numpy(np.int64), common["n"].to_numpy(np.int64)
    kind = common["ending"].to_numpy(np.int64)
    plain = np.flatnonzero(words != _END_WORD)
    own = plain[np.lexsort((words[plain], -n[plain]))[:OWN]]
    totals = np.ones(SYMBOLS)
    for row in counts.groupBy("ending").agg(F.sum(F.col("n") + 1).alias("n")).collect():
        totals[row["ending"] if row["ending"] < ENDINGS else END] += row["n"]
    np.subtract.at(totals, kind[own], n[own] + 1)
    kind[own] = ENDINGS + np.arange(len(own))
    totals[kind[own]] += n[own] + 1
    kind[words == _END_WORD] = END
    return WordTable(words, n, kind, totals)


_COPY = "learner binary, steps long, words long"


def _copy_row(learner: np.ndarray, steps: int, words: int) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({
        "learner": pa.array([learner.astype(np.float32).tobytes()], pa.binary()),
        "steps": pa.array([steps], pa.int64()), "words": pa.array([words], pa.int64())})


def _trainer(learner: np.ndarray, steps: int):
    def run(batches):
        mine, made, words = learner.copy(), steps, 0
        held, size = [], 0

        def learn():
            nonlocal made
            symbols = np.frombuffer(b"".join(held), np.uint16).astype(np.int64)
            made = train(mine, made, symbols)

        for batch in batches:
            for document in batch.column("symbols"):
                held.append(document.as_py())
                size += len(held[-1]) // 2
                if size >= 2 * TASK_WORDS:
                    learn()
                    words, held, size = words + size, [], 0
        if held:
            learn()
        if words + size:
            yield _copy_row(mine, made, words + size)
    return run


def _mean(rows) -> tuple[np.ndarray, int, int]:
    """The mean of learners by the words they saw, the most steps one made, and all words."""
    total, steps, words = np.zeros(3 * _ENDS[-1]), 0, 0
    for row in rows:
        total += np.frombuffer(row["learner"], np.float32) * float(row["words"])
        steps, words = max(steps, row["steps"]), words + row["words"]
    return (total / max(words, 1)).astype(np.float32).reshape(3, -1), steps, words


def _merge(batches):
    learner, steps, words = _mean(row for batch in batches for row in batch.to_pylist())
    if words:
        yield _copy_row(learner, steps, words)


def train_network(rows: DataFrame, tokens: int) -> Network:
    """The network after every document with a ``_round`` was learned from, ``tokens`` words and ends in all.

    ``rows`` has _round, _place (the order within it) and _symbols.
    """
    rounds = ROUNDS if tokens else 0
    learner, steps = new_learner(), 0
    for k in range(rounds):
        tasks = -(-tokens // (rounds * TASK_WORDS))
        copies = (rows.where(F.col("_round") == k).select("_place", F.col("_symbols").alias("symbols"))
                  .repartition(tasks).sortWithinPartitions("_place").select("symbols")
                  .mapInArrow(_trainer(learner, steps), _COPY))
        if tasks > 32:  # the driver gets few learners however many tasks there are
            copies = copies.repartition(int(tasks ** 0.5)).mapInArrow(_merge, _COPY)
        found, made, words = _mean(copies.collect())
        if words:
            learner, steps = found, made
    return Network.over(learner[0])


def score_documents(docs: DataFrame, held_out, seed: int = 23) -> DataFrame:
    """The columns of ``docs`` but ``text``, and the scores of every whole text.

    ``held_out`` is a boolean column, never null: nothing is learned from those rows.  Added are
    n_tokens (words and the end), n_known (of them seen in training), train_tokens, base_score (log10
    under the smoothed counts alone) and score (log10 under the model).  A null or empty text is its
    end alone.  Without training rows every word is unknown.
    """
    out = new_output_dir(docs.sparkSession, "recurrent-lm")
    training = docs.where(~held_out).select("text")
    counts = materialize(count_words(training), f"{out}/counts")
    seen = counts.agg(F.sum("n").alias("tokens"), F.count(F.lit(1)).alias("words")).first()
    tokens, words = seen["tokens"] or 0, seen["words"]
    table = _word_table(counts)

    def code(texts: pa.Array) -> pa.Array:
        fields = {"n_tokens": [], "n_known": [], "counted": [], "_symbols": [], "rare": []}
        for part in text_slices(pa.RecordBatch.from_arrays([texts], ["text"])):
            kinds, count, hashes, sizes = table.look_up(part.column("text"))
            doc = np.repeat(np.arange(len(sizes)), sizes)
            total = lambda x: np.bincount(doc, x, minlength=len(sizes))
            fields["n_tokens"].append(sizes)
            fields["n_known"].append(total(count > 0).astype(np.int64))
            fields["counted"].append(total(np.log10(np.maximum(count, 0) + 1)))
            fields["_symbols"] += [k.tobytes() for k in np.split(kinds.astype(np.uint16), np.cumsum(sizes)[:-1])]
            rare = count < 0
            ends = np.cumsum(total(rare).astype(np.int64))
            fields["rare"] += np.split(hashes[rare], ends[:-1])
        made = [pa.array(np.concatenate(fields[k]) if fields[k] else []) for k in ("n_tokens", "n_known", "counted")]
        return pa.StructArray.from_arrays([*made, pa.array(fields["_symbols"], pa.binary()),
                                           pa.array(fields["rare"], pa.list_(pa.int64()))], list(fields))

    # Words are looked up once, for training and for scoring.
    codes = F.arrow_udf(code, "n_tokens long, n_known long, counted double, _symbols binary, rare array<long>")
    coded = materialize(docs.withColumns({
        "_row": F.monotonically_increasing_id(), "_s": codes("text"),
        "_round": F.when(~held_out, F.floor(F.rand(seed) * ROUNDS)), "_place": F.when(~held_out, F.rand(seed + 1))})
        .drop("text").select("*", "_s.*").drop("_s"), f"{out}/coded")
    net, log_totals = train_network(coded, tokens), np.log10(table.totals)

    def score(symbols: pa.Array) -> pa.Array:
        found = [np.zeros(0)]
        for part in text_slices(pa.RecordBatch.from_arrays([symbols], ["text"])):
            kinds = np.frombuffer(b"".join(part.column("text").to_pylist()), np.uint16).astype(np.int64)
            sizes = pc.binary_length(part.column("text")).to_numpy().astype(np.int64) // 2
            doc = np.repeat(np.arange(len(sizes)), sizes)
            found.append(score_symbols(net, kinds, sizes) / np.log(10)
                         - np.bincount(doc, log_totals[kinds], minlength=len(sizes)))
        return pa.array(np.concatenate(found))

    scored = coded.withColumn("modelled", F.arrow_udf(score, "double")("_symbols")).drop(
        "_symbols", "_round", "_place")
    rare = (coded.select("_row", F.explode("rare").alias("word")).join(counts.select("word", "n"), "word")
            .groupBy("_row").agg(F.count(F.lit(1)).alias("_known"), F.sum(F.log10(F.col("n") + 1)).alias("_counted")))
    counted = F.col("counted") + F.coalesce("_counted", F.lit(0.0))
    return (scored.drop("rare").join(rare, "_row", "left")
            .withColumns({"n_known": F.col("n_known") + F.coalesce("_known", F.lit(0)),
                          "train_tokens": F.lit(tokens).cast("long"),
                          "base_score": counted - F.col("n_tokens") * float(np.log10(tokens + words + 1)),
                          "score": counted + F.col("modelled")})
            .drop("_row", "_known", "_counted", "counted", "modelled"))
