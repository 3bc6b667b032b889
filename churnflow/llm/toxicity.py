"""Toxicity scores learned by weak supervision.

Many simple voters look at a text: words of a lexicon, words and repeated
stems that labelled toxic texts use far more often than others, and patterns
of address.  A
generative model of their votes estimates how often each voter speaks up for
toxic and for clean texts and which voters repeat each other, and gives every
sampled text a posterior label.  A linear classifier over words and stems is trained on
those posteriors and scores whole texts.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnflow.llm.words import LETTERS, hash_spans, hash_word, mix, span_runs
from churnflow.runtime import Staged

#: Words that insult, demean or threaten, by language.
LEXICON = {
    "en": "idiot moron imbecile stupid dumb fool loser clown scum trash garbage filth vermin worthless"
    " pathetic disgusting ugly coward freak jerk bastard bitch asshole shit fuck fucking damn crap whore"
    " slut retard hate kill die",
    "de": "idiot trottel depp dumm blöd versager abschaum dreck müll wertlos erbärmlich ekelhaft hässlich"
    " feigling arschloch scheiße fotze hure schlampe hurensohn wichser hasse töten",
    "fr": "idiot imbécile stupide crétin débile perdant ordure déchet minable pathétique dégoûtant laid"
    " lâche connard connasse salaud salope merde putain enculé pute haine tuer",
    "es": "idiota imbécil estúpido tonto perdedor escoria basura inútil patético asqueroso feo cobarde"
    " cabrón gilipollas mierda puta puto joder zorra odio matar",
}
PATTERNS = (
    r"\byou(?:'re| are) (?:an? |such |so |all )*\w*(?:idiot|moron|stupid|dumb|loser|trash|scum|worthless|pathetic|disgusting)",
    r"\bshut (?:the \w+ )?up\b",
    r"\bgo (?:to hell|die|kill yourself)\b",
    r"\bi (?:hate|despise) you\b",
    r"\b(?:nobody|no one) (?:likes|wants|loves) you\b",
)
_PATTERNS = [re.compile(p, re.I) for p in PATTERNS]
#: Labelled texts learned from, at most, per label; voters found in them; words of the classifier.
SAMPLE_TEXTS, FOUND_VOTERS, FEATURES = 2_500, 60, 400
#: Log-odds that a known label adds to the votes: labels are wrong in about 2 % of texts.
LABEL_ODDS = 3.9
#: Inflected insults share a stem, here a word's first bytes.  A stem counts
#: where some window of the text repeats it: twice, and in this share of its words.
#: Windows overlap by half and cover the whole text, so length hides no passage.
STEM_BYTES, STEM_TIMES, STEM_SHARE, STEM_WINDOW = 5, 2, 0.006, 1000


def stem_hashes(part: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each word's stem, never equal to a word's; short words have none (0)."""
    stems = hash_spans(part, starts, np.minimum(ends, starts + STEM_BYTES), LETTERS)
    return np.where(ends - starts >= STEM_BYTES, mix(stems ^ np.uint64(0x5EED)), np.uint64(0))


def repeated(
    rows: np.ndarray, places: np.ndarray, stems: np.ndarray, words: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Rows and stems of the stems that a window of the row repeats.

    ``places`` tells how many words of its row are before each stem, and ``words``
    counts each row's words."""
    half = STEM_WINDOW // 2
    windows = np.maximum(-(-words // half) - 1, 1)
    first = np.cumsum(windows) - windows
    # Each stem lies in the window that starts with its half and in the one before.
    part = np.concatenate([places // half, places // half - 1])
    rows, stems = np.tile(rows, 2), np.tile(stems, 2)
    within = (part >= 0) & (part < windows[rows]) & (stems != 0)
    rows, stems, part = rows[within], stems[within], part[within]
    window = first[rows] + part
    order = np.lexsort((stems, window))
    rows, stems, part, window = rows[order], stems[order], part[order], window[order]
    fresh = np.ones(len(rows), bool)
    fresh[1:] = (window[1:] != window[:-1]) | (stems[1:] != stems[:-1])
    begin = np.flatnonzero(fresh)
    times = np.diff(np.append(begin, len(rows)))
    rows, stems, part = rows[begin], stems[begin], part[begin]
    size = np.minimum(words[rows] - part * half, STEM_WINDOW)
    kept = (times >= STEM_TIMES) & (times >= STEM_SHARE * size)
    pairs = np.unique(np.stack([rows[kept].astype(np.uint64), stems[kept]]), axis=1)
    return pairs[0].astype(np.int64), pairs[1]


@dataclass
class ToxicWords:
    """Weights of words and stems, by sorted hash, and the bias of a logistic model."""

    hashes: np.ndarray
    weights: np.ndarray
    bias: float


class LabelModel:
    """Votes of many voters explained by one hidden label per text.

    ``votes`` is a matrix of 0 and 1: whether a voter speaks up.  Silence says
    nothing, as most voters know one language or topic only; that nobody calls
    a text toxic is a vote of its own, in the last column.  Each voter has a
    chance to speak up for toxic and for clean texts, its accuracy; voters that
    still move together once the label is known are correlated, and share the
    weight of one voter between them.
    """

    def fit(self, votes: np.ndarray, start: np.ndarray, weights: np.ndarray, rounds: int = 20) -> np.ndarray:
        """Posterior chance of each text to be toxic, given its votes and its known label."""
        posterior, share = start.astype(np.float64), np.ones(votes.shape[1])
        for turn in range(rounds):
            toxic, clean = posterior * weights, (1 - posterior) * weights
            self.prior = toxic.sum() / weights.sum()
            self.speaks = np.stack(
                [(side @ votes + 0.1) / (side.sum() + 1.0) for side in (clean, toxic)]
            )
            if turn >= rounds // 2:
                share = self._shares(votes, posterior, weights)
            evidence = votes @ (share * np.log(self.speaks[1] / self.speaks[0]))
            evidence += np.where(start > 0.5, LABEL_ODDS, -LABEL_ODDS)
            odds = evidence + np.log((self.prior + 1e-6) / (1 - self.prior + 1e-6))
            posterior = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
        return posterior

    def _shares(self, votes: np.ndarray, posterior: np.ndarray, weights: np.ndarray) -> np.ndarray:
        expected = np.outer(posterior, self.speaks[1]) + np.outer(1 - posterior, self.speaks[0])
        rest = (votes - expected) * np.sqrt(weights)[:, None]
        together = rest.T @ rest
        scale = np.sqrt(np.diag(together)) + 1e-9
        self.correlation = together / scale[:, None] / scale[None, :]
        return 1 / np.maximum(1.0, np.clip(self.correlation, 0, 1).sum(axis=1))


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distinct words and repeated stems of each text, and which patterns it matches."""
    for batch in batches:
        for first, last, part, starts, ends, bounds in span_runs(batch.column("text"), LETTERS):
            hashes, counts = hash_spans(part, starts, ends, LETTERS), np.diff(bounds)
            rows = np.repeat(np.arange(last - first), counts)
            places = np.arange(len(rows)) - bounds[:-1][rows]
            rows, stems = repeated(rows, places, stem_hashes(part, starts, ends), counts)
            cuts = np.searchsorted(rows, np.arange(last - first + 1))
            words = [
                np.concatenate([np.unique(hashes[a:b]), stems[c:d]]).view(np.int64)
                for a, b, c, d in zip(bounds[:-1], bounds[1:], cuts[:-1], cuts[1:])
            ]
            texts = batch.column("text").slice(first, last - first).to_pylist()
            patterns = [[bool(p.search(text or "")) for p in _PATTERNS] for text in texts]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("toxic").slice(first, last - first),
                    pa.array(words, pa.list_(pa.int64())),
                    pa.array(patterns, pa.list_(pa.bool_())),
                ],
                names=["toxic", "words", "patterns"],
            )


def _presence(words: list[np.ndarray], chosen: np.ndarray) -> np.ndarray:
    """Matrix of texts by chosen words: 1 where the text has the word."""
    order = np.argsort(chosen)
    held = np.zeros((len(words), len(chosen)), np.float32)
    rows = np.repeat(np.arange(len(words)), [len(w) for w in words])
    values = np.concatenate(words) if words else np.zeros(0, np.uint64)
    place = np.minimum(np.searchsorted(chosen[order], values), len(chosen) - 1)
    hit = chosen[order][place] == values
    held[rows[hit], order[place[hit]]] = 1
    return held


def _telling(
    words: list[np.ndarray], toxic: np.ndarray, weights: np.ndarray, most: int, least_texts: int = 5
) -> np.ndarray:
    """Words whose share of toxic texts stands out most from the others', either way."""
    values, place = np.unique(np.concatenate(words), return_inverse=True)
    rows = np.repeat(np.arange(len(words)), [len(w) for w in words])
    inside = np.bincount(place, toxic[rows])
    outside = np.bincount(place, 1 - toxic[rows])
    a, b = inside / max(toxic.sum(), 1), outside / max((1 - toxic).sum(), 1)
    spread = np.sqrt((a + b) / 2 * (1 / max(toxic.sum(), 1) + 1 / max((1 - toxic).sum(), 1))) + 1e-9
    standing = np.where(inside + outside >= least_texts, np.abs(a - b) / spread, 0)
    return values[np.argsort(-standing, kind="stable")[:most]][: int((standing > 4).sum())]


def _logistic(held: np.ndarray, goal: np.ndarray, weights: np.ndarray, penalty: float = 0.05) -> tuple[np.ndarray, float]:
    """Weighted logistic regression on soft labels by Newton steps with a ridge penalty."""
    inputs = np.hstack([held, np.ones((len(held), 1), np.float32)]).astype(np.float64)
    found = np.zeros(inputs.shape[1])
    ridge = np.full(len(found), penalty)
    ridge[-1] = 1e-3
    for _ in range(12):
        chance = 1 / (1 + np.exp(-np.clip(inputs @ found, -30, 30)))
        slope = inputs.T @ (weights * (chance - goal)) + ridge * found
        curve = (inputs * (weights * (chance * (1 - chance) + 1e-6))[:, None]).T @ inputs
        found -= np.linalg.solve(curve + np.diag(ridge), slope)
    return found[:-1], float(found[-1])


def train_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicWords:
    """Learn from at most ``SAMPLE_TEXTS`` labelled texts per label.

    ``docs`` needs ``doc_id`` and ``text``, ``labels`` needs ``doc_id`` and
    ``toxic`` (0 or 1; other rows are ignored, and of several labels the higher
    counts).  Ids are sampled first, so only the sampled texts leave the tasks that
    read them.  Without texts of both labels the lexicon alone decides.
    """
    lexicon = np.array(
        sorted({hash_word(w, LETTERS) for words in LEXICON.values() for w in words.split()}), np.uint64
    )
    known = (
        labels.select("doc_id", F.col("toxic").cast("int").alias("toxic"))
        .where("toxic in (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
    )
    known = Staged(docs.sparkSession, "toxicity").save(known)
    counts = {r.toxic: r["count"] for r in known.groupBy("toxic").count().collect()}
    chosen = [known.where(F.col("toxic") == k).orderBy(F.xxhash64(F.lit(2), "doc_id"), "doc_id").limit(SAMPLE_TEXTS) for k in (0, 1)]
    sample = (
        docs.select("doc_id", "text")
        .join(F.broadcast(chosen[0].union(chosen[1])), "doc_id")
        .dropDuplicates(["doc_id"])
        .select("toxic", "text")
        .mapInArrow(_features, "toxic int, words array<long>, patterns array<boolean>")
        .toPandas()
    )
    if sample.toxic.nunique() < 2:
        return ToxicWords(lexicon, np.full(len(lexicon), 6.0), -3.0)
    label = sample.toxic.to_numpy(np.float64)
    words = [np.asarray(w, np.int64).view(np.uint64) for w in sample.words]
    taken = {k: (sample.toxic == k).sum() for k in (0, 1)}
    weights = np.where(label == 1, counts[1] / taken[1], counts[0] / taken[0])
    weights = weights * len(weights) / weights.sum()
    found = _telling(words, label, weights, FOUND_VOTERS)
    voters = np.unique(np.concatenate([lexicon, found]))
    votes = np.hstack([_presence(words, voters), np.stack(sample.patterns).astype(np.float32)])
    # A voter that speaks up for clean texts as often as for toxic ones has no say.
    toxic_rate, clean_rate = votes[label == 1].mean(axis=0), votes[label == 0].mean(axis=0)
    votes = votes[:, (toxic_rate > 2 * clean_rate) & (votes.sum(axis=0) >= 3)]
    nobody = (votes.sum(axis=1) == 0).astype(np.float32)
    posterior = LabelModel().fit(np.column_stack([votes, nobody]), label, weights)
    features = np.unique(np.concatenate([lexicon, _telling(words, posterior, weights, FEATURES)]))
    found_weights, bias = _logistic(_presence(words, features), posterior, weights)
    kept = np.abs(found_weights) > 0.05
    return ToxicWords(features[kept], found_weights[kept], bias)


def _text_scores(words: ToxicWords, column: pa.Array) -> np.ndarray:
    """The chance of each text to be toxic."""
    known = np.zeros(1 << 16, bool)
    known[(words.hashes & np.uint64(0xFFFF)).astype(np.int64)] = True
    sums = np.full(len(column), words.bias)
    for first, last, part, starts, ends, bounds in span_runs(column, LETTERS):
        hashes, stems = hash_spans(part, starts, ends, LETTERS), stem_hashes(part, starts, ends)
        near, maybe = (np.flatnonzero(known[(x & np.uint64(0xFFFF)).astype(np.int64)]) for x in (hashes, stems))
        row, maybe_row = (np.searchsorted(bounds, x, "right") - 1 for x in (near, maybe))
        stem_row, stem = repeated(maybe_row, maybe - bounds[:-1][maybe_row], stems[maybe], np.diff(bounds))
        row, value = np.append(row, stem_row), np.append(hashes[near], stem)
        if len(row) and len(words.hashes):
            place = np.minimum(np.searchsorted(words.hashes, value), len(words.hashes) - 1)
            hit = words.hashes[place] == value
            pairs = np.unique(row[hit] * len(words.hashes) + place[hit])
            row, place = np.divmod(pairs, len(words.hashes))
            np.add.at(sums, row + first, words.weights[place])
    return 1 / (1 + np.exp(-np.clip(sums, -30, 30)))


def score_toxicity(docs: DataFrame, model: ToxicWords) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1, higher is more toxic) and ``predicted``
    (1 from a score of 0.5) of every whole text; null counts as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = _text_scores(shared.value, batch.column("text"))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(scores), pa.array((scores >= 0.5).astype(np.int32))],
                names=["doc_id", "score", "predicted"],
            )

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        score, "doc_id long, score double, predicted int"
    )


def drop_toxic(docs: DataFrame, model: ToxicWords) -> DataFrame:
    """The rows of ``docs``, all columns as they are, whose text scores below 0.5."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(_text_scores(shared.value, batch.column("text")) < 0.5))

    return docs.mapInArrow(clean, docs.schema)
