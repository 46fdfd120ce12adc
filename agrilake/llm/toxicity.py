"""Scoring documents for abuse by a lexicon that also catches misspelled terms.

The lexicon is a trie. Its product with Levenshtein automata of one edit, made deterministic,
is one table: state and letter class give the next state. All words of a batch run through it
side by side, so words that match nothing drop out after a letter or two.

Each match is then read in its context. Quotation marks around it or words that report speech
before it count as quotation, words that address someone as abuse. A logistic model over these
counts gives the score.

The model is fitted on a bounded sample of labelled documents. The sample also adds stems to
the lexicon: beginnings of words that stand before many different words in abusive documents
and hardly in others, which covers languages the list has no terms for. And it takes words
away: those near a term that turn out to be ordinary.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from agrilake.sources.storage import written

# Common English insults.
LEXICON = """
airhead arrogant arsehole asshole bastard bimbo bitch bonehead brainless brat buffoon bully
clown clueless coward creep cretin crook degenerate deluded despicable dimwit dirtbag disgrace
disgusting douche dumb dumbass dummy dunce fool foolish freak garbage gross halfwit hideous
hypocrite idiot idiotic ignorant imbecile incompetent jackass jerk laughable lazy liar loser lowlife
lunatic maggot moron moronic nasty nitwit numbskull nutcase parasite pathetic pervert pig pinhead
prick psycho punk rat repulsive retard revolting rotten scum scumbag shameful shit shithead sicko
simpleton sissy skank sleazy slimeball slob slut snake sucker stupid swine thug traitor trash trashy
twat twerp ugly useless vermin vile wanker weasel weirdo whore wimp worm worthless wretch
""".split()
# Terms shorter than this match only as written: one edit turns them into ordinary words.
SHORTEST_MISSPELLED = 5
QUOTES = re.compile("[\"“”«»„]")
REPORTS = re.compile(r"\b(said|says|called|calls|quote|quoted|word|words|term|wrote|reported|insult|slur)\b", re.I)
ADDRESSES = re.compile(r"\b(you|your|youre|you're|ur|u|are|shut|hate)\b", re.I)
# Words as stems are learned from, in any script.
WORDS = re.compile(r"[^\W\d_]+")
# Characters before and after a match that make up its context.
WINDOW = 48

# A stem has at least so many letters and so many different words after it in abusive documents,
# and is so many times as frequent there as in others. So many of the most telling ones are kept.
STEM_LETTERS, STEM_CONTEXTS, STEM_RATIO, STEMS = 3, 6, 10, 200

# Distinct pairs of words a task collects before it hands them on.
HELD_PAIRS = 50_000

FEATURES = ["written", "misspelled", "stems", "quoted", "addressed", "distinct", "density"]
KINDS = {1: "misspelled", 2: "written", 3: "stems"}
OTHER_LETTER = 27
LAST_CLASS = 0x10000


def _letter_classes(own: str = "") -> np.ndarray:
    """Class of each code point below U+10000: 1 to 26 a letter, 27 another letter, 0 no letter.

    The last class stands for all code points beyond. Accents are dropped, except from the letters in
    ``own``, which get classes from 28 on. Digits and signs that stand in for letters count as those letters.
    """
    classes = np.zeros(LAST_CLASS + 1, dtype=np.uint16)
    places = {letter: OTHER_LETTER + 1 + i for i, letter in enumerate(own)}
    for point in range(LAST_CLASS):
        char = chr(point).lower()
        if char in places:
            classes[point] = places[char]
        elif point < 0x250 and "a" <= _plain(char) <= "z":
            classes[point] = ord(_plain(char)) - 96
        elif char.isalnum():
            classes[point] = OTHER_LETTER
    for sign, letter in zip("013457@$", "oieastas"):
        classes[ord(sign)] = ord(letter) - 96
    classes[LAST_CLASS] = OTHER_LETTER
    return classes


def _plain(char: str) -> str:
    return unicodedata.normalize("NFD", char)[0]


@dataclass
class Automaton:
    """``step[state, letter class]``; state 0 is dead. ``accepts``: 0 no, 1 misspelled, 2 as written, 3 stem."""

    step: np.ndarray
    accepts: np.ndarray
    start: int
    classes: np.ndarray


def build_automaton(terms: list[str], stems: Iterable[str] = ()) -> Automaton:
    """The lexicon's trie within one edit after the first letter, as one deterministic table.

    Stems match any word that begins with them as written.
    """
    own = "".join(sorted({c for stem in stems for c in stem if not "a" <= c <= "z" and ord(c) < LAST_CLASS}))
    classes = _letter_classes(own)
    plain = {OTHER_LETTER + 1 + i: ord(_plain(c)) - 96 for i, c in enumerate(own) if "a" <= _plain(c) <= "z"}
    children: list[dict[int, int]] = [{}]
    ends: list[int] = [0]
    begun: set[int] = set()
    for term, is_stem in [*((t, False) for t in terms), *((t, True) for t in stems)]:
        node = 0
        for letter in term:
            code = int(classes[min(ord(letter), LAST_CLASS)])
            if code not in children[node]:
                children[node][code] = len(children)
                children.append({})
                ends.append(0)
            node = children[node][code]
        if is_stem:
            begun.add(node)
        else:
            ends[node] = len(term)

    def with_skips(items: set[tuple[int, int]]) -> frozenset:
        # A letter of the term may be missing from the word.
        return frozenset(items | {(c, 1) for n, e in items if e == 0 and n for c in children[n].values()})

    start = with_skips({(0, 0)})
    states, queue, rows, accepts = {frozenset(): 0, start: 1}, [frozenset(), start], [], []
    for state in queue:  # grows while new states turn up
        row = []
        for letter in range(OTHER_LETTER + 1 + len(own)):
            after = set()
            for node, edits in state if letter else ():
                if node in begun and edits == 0 or edits == 2:
                    after.add((node, 2))  # past a stem: the rest of the word is free
                if edits == 2:
                    continue
                for same in {letter, plain.get(letter, letter)} & children[node].keys():
                    after.add((children[node][same], edits))
                if edits == 0 and node:
                    after.add((node, 1))  # a letter too many
                    after.update((c, 1) for c in children[node].values())  # another letter
            after = with_skips(after)
            if after not in states:
                states[after] = len(queue)
                queue.append(after)
            row.append(states[after])
        rows.append(row)
        exact = any(edits == 0 and ends[node] for node, edits in state)
        close = any(edits == 1 and ends[node] >= SHORTEST_MISSPELLED for node, edits in state)
        stem = any(edits == 2 or edits == 0 and node in begun for node, edits in state)
        accepts.append(2 if exact else 3 if stem else int(close))
    return Automaton(np.array(rows, dtype=np.int32), np.array(accepts, dtype=np.uint8), 1, classes)


def find_terms(text: str, automaton: Automaton) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
    """Starts, ends and kinds of the matching words, and the number of words."""
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype="<u4")
    letters = np.append(automaton.classes[np.minimum(points, LAST_CLASS)], np.uint16(0))
    is_letter = letters > 0
    begins = np.flatnonzero(is_letter & ~np.concatenate([[False], is_letter[:-1]]))
    at, state = begins, np.full(len(begins), automaton.start, dtype=np.int32)
    starts, found_starts, found_ends, kinds = begins, [], [], []
    while len(at):
        state = automaton.step[state, letters[at]]
        at = at + 1
        ended = letters[at] == 0
        hit = ended & (automaton.accepts[state] > 0)
        if hit.any():
            found_starts.append(starts[hit])
            found_ends.append(at[hit])
            kinds.append(automaton.accepts[state[hit]])
        going = ~ended & (state > 0)
        at, state, starts = at[going], state[going], starts[going]
    if not found_starts:
        none = np.empty(0, dtype=np.int64)
        return none, none, none, len(begins)
    return np.concatenate(found_starts), np.concatenate(found_ends), np.concatenate(kinds), len(begins)


def _features(text: str, matches: Iterator[tuple[int, int, int]], n_words: int) -> list[float]:
    counts, terms = dict.fromkeys(FEATURES, 0.0), set()
    for start, end, kind in matches:
        before, after = text[max(0, start - WINDOW) : start], text[end : end + WINDOW]
        # Inside a quotation: a mark just before the match or an open one, and one after it.
        quoted = bool(QUOTES.search(before) and QUOTES.search(after)) or bool(REPORTS.search(before))
        addressed = not quoted and bool(ADDRESSES.search(before) or ADDRESSES.search(after))
        counts["quoted" if quoted else KINDS[kind]] += 1
        counts["addressed"] += addressed
        if kind >= 2 and not quoted:
            terms.add(text[start:end].lower())
    counts["distinct"] = len(terms)
    counts["density"] = 100.0 * (counts["written"] + counts["stems"]) / max(20, n_words)
    return [float(np.log1p(counts[name])) for name in FEATURES]


@dataclass
class Model:
    """A lexicon as adapted to labelled documents, and the weights of its counts, the constant first."""

    stems: list[str] = field(default_factory=list)
    ordinary: list[str] = field(default_factory=list)
    # Without labels, one unquoted term as written is likely abuse.
    weights: list[float] = field(default_factory=lambda: [-3.0, 6.0, 1.0, 6.0, 0.0, 0.0, 0.0, 0.0])


def term_features(text: Column, model: Model) -> Column:
    """The model's inputs for a text, an array in the order of ``FEATURES``; zeros for a null text."""
    automaton = build_automaton(LEXICON, model.stems)
    ordinary = frozenset(model.ordinary)

    @F.pandas_udf("array<double>")
    def features(texts: pd.Series) -> pd.Series:
        rows = []
        for value in texts:
            value = value or ""
            starts, ends, kinds, n_words = find_terms(value, automaton)
            matches = zip(starts.tolist(), ends.tolist(), kinds.tolist())
            abusive = (m for m in matches if value[m[0] : m[1]].lower() not in ordinary)
            rows.append(_features(value, abusive, n_words))
        return pd.Series(rows, dtype=object)

    return features(text)


def _learn_words(labelled: DataFrame) -> tuple[list[str], list[str]]:
    """Stems of abusive documents, and ordinary words that the lexicon would match."""
    def contexts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[tuple[str, str, bool]] = set()
        for batch in batches:
            for text, toxic in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist()):
                words = WORDS.findall((text or "").lower())
                seen.update((a, b, toxic) for a, b in zip(words, [*words[1:], ""]))
                if len(seen) > HELD_PAIRS:
                    yield handed(seen)
                    seen.clear()
        yield handed(seen)

    def handed(seen: set[tuple[str, str, bool]]) -> pa.RecordBatch:
        columns = [pa.array(c, t) for c, t in zip(zip(*seen) if seen else ([], [], []), types)]
        return pa.RecordBatch.from_arrays(columns, ["word", "after", "toxic"])

    types = [pa.string(), pa.string(), pa.bool_()]
    rows = labelled.select("text", (F.col("toxic") > 0).alias("toxic"))
    pairs = rows.mapInArrow(contexts, "word string, after string, toxic boolean").distinct()
    count = [F.count_if("toxic").alias("abusive"), F.count_if(~F.col("toxic")).alias("other")]
    words = written(pairs.groupBy("word").agg(*count))

    lengths = F.sequence(F.lit(STEM_LETTERS), F.length("word"))
    begun = words.where((F.length("word") >= STEM_LETTERS) & ~F.col("word").isin(LEXICON)).withColumn("n", F.explode(lengths))
    begun = begun.groupBy(F.expr("left(word, n)").alias("stem")).agg(F.sum("abusive").alias("abusive"), F.sum("other").alias("other"))
    # Either kind of document may be without words.
    abusive, other = (max(1, total or 0) for total in words.agg(F.sum("abusive"), F.sum("other")).first())
    ratio = F.col("abusive") / abusive / (F.greatest(F.col("other"), F.lit(0.5)) / other)
    telling = begun.where((F.col("abusive") >= STEM_CONTEXTS) & (ratio >= STEM_RATIO))
    stems: list[str] = []
    for row in telling.orderBy(F.desc(F.col("abusive") * F.log(ratio)), "stem").limit(10 * STEMS).collect():
        if len(stems) < STEMS and not any(row["stem"].startswith(s) or s.startswith(row["stem"]) for s in stems):
            stems.append(row["stem"])

    automaton = build_automaton(LEXICON)

    @F.pandas_udf("boolean")
    def matches(values: pd.Series) -> pd.Series:
        return values.map(lambda word: len(find_terms(word, automaton)[0]) > 0)

    # At most the words within one edit of the lexicon.
    ordinary = words.where("other > abusive").where(matches("word")).select("word").collect()
    return stems, sorted(r["word"] for r in ordinary)


def fit(docs: DataFrame, labels: DataFrame, sample: int = 10_000) -> Model:
    """A model fitted on labelled documents.

    ``labels`` has ``doc_id`` and ``toxic``. At most ``sample`` labelled documents are used, those
    lowest by a hash of their id. Without labels, or with labels of one kind only, the model is
    the plain lexicon.
    """
    usable = labels.where(F.col("doc_id").isNotNull() & F.col("toxic").isNotNull()).select("doc_id", "toxic")
    chosen = usable.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    # At most ``sample`` small rows: safe to send to every task.
    labelled = written(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"))
    if labelled.select("toxic").distinct().count() < 2:
        return Model()
    model = Model(*_learn_words(labelled))
    rows = labelled.select(F.col("toxic").cast("double").alias("y"), term_features(F.col("text"), model).alias("x"))
    rows = rows.toPandas()
    x = np.column_stack([np.ones(len(rows)), np.array(rows["x"].tolist())])
    y, weights, ridge = rows["y"].to_numpy(), np.zeros(x.shape[1]), np.full(x.shape[1], 0.5)
    for _ in range(30):  # Newton steps with a small penalty, which keeps separable classes finite
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (p - y) + ridge * weights
        curve = (x * (p * (1 - p))[:, None]).T @ x + np.diag(ridge)
        step = np.linalg.solve(curve, slope)
        weights -= step
        if np.abs(step).max() < 1e-6:
            break
    model.weights = weights.tolist()
    return model


def toxicity_score(text: Column, model: Model) -> Column:
    """Chance from 0 to 1 that a text is abusive. Null and empty texts get the score of no match."""
    sums = F.aggregate(
        F.zip_with(term_features(text, model), F.array(*[F.lit(w) for w in model.weights[1:]]), lambda x, w: x * w),
        F.lit(float(model.weights[0])),
        lambda total, x: total + x,
    )
    return 1 / (1 + F.exp(-sums))
