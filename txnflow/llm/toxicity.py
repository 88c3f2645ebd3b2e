"""Score texts for toxicity with weak supervision.

Words and word beginnings that toxic documents use in many contexts, and clean
ones hardly, become lexicon and pattern voters.  A generative label model with one
hidden class per document estimates from the votes on all documents how accurate
each voter is and which voters go together.  Its posterior labels then train a
linear classifier on how often and how densely the words occur.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txnflow.llm import text_arrays as X
from txnflow.llm.bpe import with_document
from txnflow.llm.licenses import word_hashes
from txnflow.session import shared_work_dir

#: Labelled documents of each class from which the lexicon is chosen, and documents that train the classifier.
LABELLED, TRAINED = 2048, 16384
#: Entries are whole words and the first so many characters of words.
BEGINNINGS = (4, 5)
#: An entry needs so many contexts in toxic texts, and so many times more per text there than in clean ones.
CONTEXTS, RATIO = 5, 3.0
#: A voter fires when a text has its entry so many times.
TIMES = (1, 2, 3, 5)
#: A clean text that a voter marks by mistake costs as much as so many toxic ones that it finds.
MISTAKE = 5
#: How much the labelled texts count in the label model, next to all others.
ANCHOR = 10
#: Two entries are one if they share so much of the texts that either marks.
ALIKE = 0.8
#: The label model is fitted in so many rounds at most, fewer once its log odds change by less than SETTLED.
ROUNDS, SETTLED = 60, 0.001
#: Tasks that add up votes; each sends one small matrix to the driver per round.
SUM_TASKS = 32


def entries_of(column: pa.Array) -> tuple[X.Words, np.ndarray]:
    """The words of a column, and the hashes of each word (first row) and of its beginnings."""
    texts = X.texts_of(column)
    words, hashes = word_hashes(texts)
    leads = np.append(np.flatnonzero(texts.data & 0xC0 != 0x80), len(texts.data))
    first = np.searchsorted(leads, words.start)
    out = [hashes]
    for size in BEGINNINGS:
        end = np.minimum(leads[np.minimum(first + size, len(leads) - 1)], words.end)
        out.append(X.mix(X.span_hashes(texts.data, words.start, end) + np.uint64(size)))
    return words, np.array(out)


@dataclass
class Model:
    """The hashes of the lexicon's entries, how often each must occur to vote, and the classifier's weights."""

    lexicon: np.ndarray
    times: np.ndarray
    weights: np.ndarray


def hits_of(column: pa.Array, lexicon: np.ndarray) -> tuple[X.Words, np.ndarray, np.ndarray, np.ndarray]:
    """Which text has which entry of the sorted lexicon, and how often; only pairs that occur."""
    words, entries = entries_of(column)
    document, found = words.document(), [np.zeros(0, np.int64)]
    for hashes in entries if len(lexicon) else []:
        hit = np.flatnonzero(np.isin(hashes, lexicon))
        found.append(document[hit] * len(lexicon) + np.searchsorted(lexicon, hashes[hit]))
    pairs, n = np.unique(np.concatenate(found), return_counts=True)
    return words, pairs // max(1, len(lexicon)), pairs % max(1, len(lexicon)), n


def counts_of(column: pa.Array, lexicon: np.ndarray) -> np.ndarray:
    """How often each text has each entry of a small lexicon; the last column counts all its words."""
    words, text, entry, n = hits_of(column, lexicon)
    out = np.zeros((len(column), len(lexicon) + 1), np.int64)
    out[text, entry], out[:, -1] = n, words.counts()
    return out


def votes_of(counts: np.ndarray, times: np.ndarray) -> np.ndarray:
    """One column per voter: each lexicon entry, then several entries, and many of their words in the text."""
    fires = counts[:, :-1] >= times
    total = (counts[:, :-1] * fires).sum(axis=1)
    return np.column_stack([fires, fires.sum(axis=1) > 1, total > 5]).astype(np.int8)


def features_of(counts: np.ndarray, times: np.ndarray) -> np.ndarray:
    """The votes, whether there are any, and a constant."""
    votes = votes_of(counts, times)
    return np.column_stack([votes, votes.any(axis=1), np.ones(len(counts))])


def choose_lexicon(labelled: DataFrame, folder: str) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Choose the voters from a bounded number of rows (row, text, toxic).

    Returns the hashes of their entries, how often each must occur, and the votes
    and labels of the given texts.

    Occurrences count once per word before them, so copies of one document don't
    make its words look telling.  Of entries that mark the same texts, those that
    reach texts with few others come first.  Every entry is kept that finds more than
    its mistakes cost, in either half of the texts and next to the entries before it.
    Spark counts the texts that each entry marks; the driver gets only the marks of
    useful entries on toxic texts.
    """
    spark = labelled.sparkSession

    def contexts(batches):
        for batch in batches:
            for rows in X.slices(batch, "text"):
                words, entries = entries_of(rows.column("text"))
                toxic = np.repeat(rows.column("toxic").to_numpy(), words.counts()).astype(np.uint64)
                before = np.append(np.uint64(0), entries[0])[: len(words)]
                before[words.first[:-1][words.counts() > 0]] = 0  # nothing comes before a text
                before = before << np.uint64(1) | toxic
                for hashes in entries:
                    seen = np.unique(X.mix(hashes) ^ before, return_index=True)[1]
                    yield pa.record_batch([pa.array(hashes[seen].view(np.int64)), pa.array(before[seen].view(np.int64)), pa.array(toxic[seen].astype(np.int64))], ["entry", "before", "toxic"])

    seen = labelled.select("text", "toxic").mapInArrow(contexts, "entry long, before long, toxic long").distinct()
    entries = seen.groupBy("entry").agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("clean"))
    texts = {r.toxic: r["count"] for r in labelled.groupBy("toxic").count().collect()}
    share = texts.get(1, 0) / max(1, texts.get(0, 0))
    # How unlikely an entry's contexts are if it is as usual in clean texts (the log of a bound on the chance).
    # Among so many entries, what is likelier than one in their number would turn up without meaning.
    total = entries.agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"), F.count_if(F.col("toxic") >= CONTEXTS).alias("tested")).first()
    usual = (total.toxic or 0) / max(1, (total.toxic or 0) + (total.clean or 0))
    n = F.col("toxic") + F.col("clean")
    part = lambda c, p: F.when(F.col(c) > 0, F.col(c) * F.log(F.col(c) / (n * max(p, 1e-9)))).otherwise(0.0)
    unlikely = part("toxic", usual) + part("clean", 1 - usual) > math.log(max(1, total.tested))
    telling = entries.where((F.col("toxic") >= CONTEXTS) & (F.col("toxic") >= RATIO * share * F.col("clean")) & unlikely)
    found = np.sort(telling.select("entry").toArrow().column("entry").to_numpy().view(np.uint64))

    def mark(batches):
        for batch in batches:
            for rows in X.slices(batch, "text"):
                _, text, entry, n = hits_of(rows.column("text"), found)
                taken = [rows.column(c).take(pa.array(text)) for c in ("row", "half", "toxic")]
                yield pa.record_batch([*taken, pa.array(entry), pa.array(n)], ["row", "half", "toxic", "entry", "n"])

    halves = labelled.select("row", "text", "toxic", F.pmod(F.xxhash64("text"), F.lit(2)).alias("half"))
    halves.mapInArrow(mark, "row long, half long, toxic int, entry long, n long").write.parquet(f"{folder}/marks")
    marks = spark.read.parquet(f"{folder}/marks")
    marks = marks.withColumn("times", F.explode(F.filter(F.array(*map(F.lit, TIMES)), lambda t: t <= F.col("n"))))
    toxic, clean = ([F.count_if((F.col("toxic") == label) & (F.col("half") == h)) for h in (0, 1)] for label in (1, 0))
    holds = (toxic[0] > MISTAKE * share * clean[0]) & (toxic[1] > MISTAKE * share * clean[1])
    sums = marks.groupBy("times", "entry").agg(holds.alias("holds"), (MISTAKE * share * (clean[0] + clean[1])).alias("cost"))
    useful = sums.where("holds").select("times", "entry", "cost").toArrow().sort_by([("times", "ascending"), ("entry", "ascending")])
    times_of, entry_of, cost = (useful.column(c).to_numpy() for c in ("times", "entry", "cost"))
    numbers = spark.createDataFrame(useful.select(["times", "entry"]).append_column("mark", pa.array(np.arange(len(useful)))))
    pairs = marks.where("toxic = 1").join(numbers, ["times", "entry"]).select("row", "mark").toArrow()
    rows, text = np.unique(pairs.column("row").to_numpy(), return_inverse=True)
    hits = np.zeros((len(rows), len(useful)), np.float32)
    hits[text, pairs.column("mark").to_numpy()] = 1

    size = hits.sum(axis=0)
    need, free, chosen = np.ones(len(hits), np.float32), np.ones(len(useful), bool), []
    while free.any():
        gain = np.where(free, need @ hits - cost, -1)
        best = int(gain.argmax())
        if gain[best] <= 0:
            break
        chosen.append(best)
        new = hits[:, best]
        need[new > 0] /= 2
        both = new @ hits
        free &= (both < ALIKE * (size + size[best] - both)) & (entry_of != entry_of[best])
    chosen = np.array(sorted(chosen, key=lambda i: entry_of[i]), int)
    lexicon, times = found[entry_of[chosen]], times_of[chosen]

    def count(batches):
        for batch in batches:
            for rows in X.slices(batch, "text"):
                votes = votes_of(counts_of(rows.column("text"), lexicon), times)
                yield pa.record_batch([pa.array([v.tobytes() for v in votes], pa.binary()), rows.column("toxic")], ["votes", "toxic"])

    known = labelled.select("text", "toxic").mapInArrow(count, "votes binary, toxic int").toArrow().sort_by([("votes", "ascending"), ("toxic", "ascending")])
    votes = np.frombuffer(b"".join(known.column("votes").to_pylist()), np.int8).reshape(len(known), len(lexicon) + 2)
    return lexicon, times, votes, known.column("toxic").to_numpy() == 1


def chances(votes: np.ndarray, odds: np.ndarray, parent: np.ndarray, prior: float) -> np.ndarray:
    """The chance that each row of votes comes from the toxic class.

    ``odds`` has, for each voter, the log odds of the clean class by what its parent
    and itself say.
    """
    x = prior + odds[np.arange(votes.shape[1]), votes[:, parent], votes].sum(axis=1)
    return 1 / (1 + np.exp(np.clip(x, -500, 500)))


def vote_sums(votes: np.ndarray, n: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """For the clean and the toxic class: how often each two voters fire together, and last the number of texts."""
    v = np.column_stack([votes, np.ones(len(votes))])
    return np.array([(v * weight[:, None]).T @ v for weight in (n * (1 - toxic), n * toxic)])


def label_model(sums_of: Callable, known: np.ndarray, labels: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
    """Fit the label model; returns the chance that rows of votes come from the toxic class.

    ``sums_of`` gives the ``vote_sums`` of all texts for a function from votes to
    chances; ``known`` has the votes on labelled texts, ``labels`` whether those are
    toxic.  In each class, a voter depends on the one voter it goes together with most
    (a tree), so voters that repeat each other don't count twice.
    """
    m = known.shape[1]
    sure = [known[~labels].astype(float), known[labels].astype(float)]
    model, odds = (lambda votes: np.where(votes.any(axis=1), 0.99, 0.01)), np.zeros((m, 2, 2))  # to begin with
    for _ in range(ROUNDS):
        sums, shared, tables = sums_of(model), np.zeros((m, m)), []
        for found, anchor in zip(sums, sure):
            both, total = found[:-1, :-1], found[-1, -1]
            if len(anchor):
                scale = ANCHOR * total / len(anchor)
                both = (both + scale * anchor.T @ anchor) / (1 + ANCHOR)
            alone = np.diag(both)
            joint = np.array([[total - alone[:, None] - alone[None, :] + both, alone[None, :] - both], [alone[:, None] - both, both]])
            p = (np.maximum(joint, 0) + 0.25) / (total + 1)  # p[a, b, i, j]: voter i says a, voter j says b
            single = (np.array([total - alone, alone]) + 0.5) / (total + 1)
            shared += total * (p * np.log(p / (single[:, None, :, None] * single[None, :, None, :]))).sum(axis=(0, 1))
            tables.append((p, single))
        parent, near, left = np.zeros(m, int), shared[0].copy(), np.arange(m) > 0
        while left.any():
            j = int(np.where(left, near, -np.inf).argmax())
            left[j] = False
            closer = left & (shared[j] > near)
            near[closer], parent[closer] = shared[j, closer], j
        logs = []
        for p, single in tables:
            pairs = p[:, :, parent, np.arange(m)]
            log = np.log(pairs / pairs.sum(axis=1, keepdims=True)).transpose(2, 0, 1)
            log[0] = np.log(single[:, 0])  # the first voter has no parent
            logs.append(log)
        before, odds = odds, logs[0] - logs[1]
        prior = float(np.log((sums[0, -1, -1] + 1) / (sums[1, -1, -1] + 1)))
        model = partial(chances, odds=odds, parent=parent, prior=prior)
        if np.abs(odds - before).max() < SETTLED:
            break
    seen: dict[bytes, np.ndarray] = {}
    for pattern, label in zip(known, labels):
        seen[pattern.tobytes()] = seen.get(pattern.tobytes(), np.zeros(2)) + ((ANCHOR, 0) if label else (0, ANCHOR * MISTAKE))

    def chance(votes: np.ndarray) -> np.ndarray:
        """Labelled texts with just the same votes say more than the model."""
        toxic = model(votes)
        sums = np.column_stack([toxic, 1 - toxic]) + np.array([seen.get(v.tobytes(), np.zeros(2)) for v in votes]).reshape(-1, 2)
        return sums[:, 0] / sums.sum(axis=1)

    return chance


def fit_classifier(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Logistic regression on soft labels, by Newton's method with a small penalty."""
    weights = np.zeros(features.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(features @ weights, -30, 30)))
        slope = features.T @ (labels - p) - 0.1 * weights
        curve = (features * (p * (1 - p))[:, None]).T @ features + 0.1 * np.eye(len(weights))
        weights += np.linalg.solve(curve, slope)
    return weights


def fit(docs: DataFrame, labels: DataFrame, trains: Column, doc_id: str = "doc_id", text: str = "text", toxic: str = "toxic") -> Model:
    """Train on the rows and labels for which ``trains``, a column over doc_id, is true.

    Reads at most LABELLED labelled texts of each class and TRAINED texts for the
    classifier; the label model counts the votes on all training rows.  Without a
    telling word, every text gets the same low score.
    """
    spark = docs.sparkSession
    given = docs.where(trains).select(F.col(f"`{doc_id}`").alias("doc_id"), F.col(f"`{text}`").cast("string").alias("text"))
    known = labels.where(trains).select(F.col(f"`{doc_id}`").alias("doc_id"), F.col(f"`{toxic}`").cast("int").alias("toxic")).dropna()
    known = known.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    order = F.xxhash64("doc_id")
    picked = known.where("toxic = 1").orderBy(order).limit(LABELLED).union(known.where("toxic = 0").orderBy(order).limit(LABELLED))
    folder = shared_work_dir(spark)
    texts = given.join(F.broadcast(picked), "doc_id").select(F.monotonically_increasing_id().alias("row"), "text", "toxic")
    texts.write.parquet(f"{folder}/labelled")
    lexicon, times, known_votes, known_toxic = choose_lexicon(spark.read.schema(texts.schema).parquet(f"{folder}/labelled"), folder)
    if not len(lexicon):
        return Model(lexicon, times, np.array([0.0, 0.0, 0.0, -5.0]))

    def vote(batches):
        for batch in batches:
            for rows in X.slices(batch, "text"):
                counts = counts_of(rows.column("text"), lexicon)
                rows_of, n = np.unique(votes_of(counts, times), axis=0, return_counts=True)
                yield pa.record_batch([pa.array([r.tobytes() for r in rows_of], pa.binary()), pa.array(n)], ["votes", "n"])

    given.select("text").mapInArrow(vote, "votes binary, n long").groupBy("votes").agg(F.sum("n").alias("n")).write.parquet(f"{folder}/votes")
    patterns = spark.read.schema("votes binary, n long").parquet(f"{folder}/votes")
    voters = known_votes.shape[1]

    def sums_of(chance) -> np.ndarray:
        def add(batches):
            total = np.zeros((2, voters + 1, voters + 1))
            for batch in batches:
                votes = np.frombuffer(b"".join(batch.column("votes").to_pylist()), np.int8).reshape(-1, voters)
                total += vote_sums(votes, batch.column("n").to_numpy(), chance(votes))
            yield pa.record_batch([pa.array([total.tobytes()], pa.binary())], ["sums"])

        return sum((np.frombuffer(r.sums).reshape(2, voters + 1, voters + 1) for r in patterns.coalesce(SUM_TASKS).mapInArrow(add, "sums binary").collect()), np.zeros((2, voters + 1, voters + 1)))

    posterior = label_model(sums_of, known_votes, known_toxic)

    # Rows for the classifier: those with the smallest hashed ids.
    chosen = given.select("doc_id").orderBy(order, "doc_id").limit(TRAINED).distinct()

    def count(batches):
        for batch in batches:
            for rows in X.slices(batch, "text"):
                yield pa.record_batch([pa.array(list(counts_of(rows.column("text"), lexicon)), pa.list_(pa.int64()))], ["counts"])

    rows = given.join(F.broadcast(chosen), "doc_id").select("text").mapInArrow(count, "counts array<long>").limit(2 * TRAINED).toArrow()
    counts = rows.column("counts").combine_chunks().flatten().to_numpy().reshape(-1, len(lexicon) + 1)
    targets = posterior(votes_of(counts, times))
    return Model(lexicon, times, fit_classifier(features_of(counts, times), targets))


def score(docs: DataFrame, model: Model, text: str = "text") -> DataFrame:
    """Each input row as ``document`` with the chance (0 to 1) that its whole text is toxic; null counts as empty."""

    def scored(batches):
        for batch in batches:
            for rows in X.slices(batch, "text"):
                x = features_of(counts_of(rows.column("text"), model.lexicon), model.times) @ model.weights
                yield pa.record_batch([rows.column("document"), pa.array(1 / (1 + np.exp(-np.clip(x, -500, 500))))], ["document", "score"])

    given = with_document(docs, text)
    return given.mapInArrow(scored, T.StructType([given.schema["document"]]).add("score", "double"))
