"""Spelling variants: words of a corpus that one edit turns into each other.

Near words are found by finite-state composition. The vocabulary becomes a
minimal acceptor, which is composed with a transducer that makes exactly one
edit, and with the acceptor again: what the composition accepts are the pairs of
words with one character inserted or replaced between them.

The composition is worked out by initial state, that is by the prefix that both
words share before the edit. A prefix that very many words share is never one
task's work: its edits within the next ``WINDOW`` characters are sought among
the words that also agree behind them, and all later edits under longer
prefixes. Such a group is bounded by the alphabet, not by the corpus. Every pair
has one place, so it is found once.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import batched, groupby
from operator import itemgetter

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchside.llm.stored import stored
from pitchside.operators.dims import bounded_broadcast

#: A word: Latin letters without and with accents.
LETTERS = re.compile("[A-Za-zÀ-ÿ]+")
#: Words that may share an initial state before it is split.
GROUP = 5_000
#: Characters by which a shared prefix grows when it is split.
WINDOW = 3
#: The width of a place where an edit may lie anywhere.
ANYWHERE = 2**31 - 1
#: Distinct words that a task counts before it hands its counts on.
COUNTED = 300_000


def word_counts(docs: DataFrame, min_length: int = 5, min_count: int = 3) -> DataFrame:
    """word and n, its occurrences in all of ``docs`` (text), for words of that length and number at least.

    Only A-Z are lower-cased. Null and empty texts have no words; repeated rows
    count each time; other columns are ignored.
    """
    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: Counter[str] = Counter()
        for frame in frames:
            for text in frame.text:
                counts.update(LETTERS.findall((text or "").encode("utf-8", "replace").lower().decode()))
                if len(counts) > COUNTED:
                    yield pd.DataFrame(counts.items(), columns=["word", "n"])
                    counts.clear()
        yield pd.DataFrame({"word": [*counts], "n": [*counts.values()]}).astype({"word": "str", "n": "int64"})

    counts = docs.select("text").mapInPandas(count, "word string, n long").where(F.char_length("word") >= min_length)
    return counts.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def minimal_acceptor(words: list[str]) -> list[tuple[bool, dict[str, int]]]:
    """States of the smallest automaton that accepts ``words`` (sorted, distinct) and nothing else.

    A state says whether words end there and where each character leads. Every
    state comes after those it leads to, so the initial one is the last.
    """
    states: list[tuple[bool, dict[str, int]]] = []
    known: dict[tuple, int] = {}
    path: list[list] = [[False, {}, ""]]  # open states on the latest word, with the character that leads there

    def close(keep: int) -> None:
        while len(path) > keep:
            ends, arcs, char = path.pop()
            state = known.setdefault((ends, *arcs.items()), len(states))
            if state == len(states):
                states.append((ends, arcs))
            if path:
                path[-1][1][char] = state

    last = ""
    for word in words:
        shared = next((i for i, (a, b) in enumerate(zip(last, word)) if a != b), min(len(last), len(word)))
        close(shared + 1)
        path += [[False, {}, char] for char in word[shared:]]
        path[-1][0] = True
        last = word
    close(0)
    return states


def one_edit_pairs(words: list[str]) -> Iterator[tuple[str, str, int]]:
    """Pairs of ``words`` (sorted, distinct) that are one edit apart, with the place of the edit, each pair once.

    Of words of different lengths the longer one comes first. An edit that can
    be made at several places, in a run of equal characters, counts at the last.
    """
    states = minimal_acceptor(words)

    def accepted_by_both(a: int, b: int, not_first: str = "") -> Iterator[str]:
        paths = [(a, b, "")]
        while paths:
            a, b, read = paths.pop()
            (a_ends, a_arcs), (b_ends, b_arcs) = states[a], states[b]
            if a_ends and b_ends:
                yield read
            for char in a_arcs.keys() & b_arcs.keys():
                if read or char != not_first:
                    paths.append((a_arcs[char], b_arcs[char], read + char))

    edits: list[list[tuple[str, str]]] = []  # what follows on a state's way in: the edit and the rest of both words
    leads: list[bool] = []
    for state, (_, arcs) in enumerate(states):
        chars = [*arcs.items()]
        edits.append([(a + rest, b + rest) for i, (a, to) in enumerate(chars) for b, other in chars[:i]
                      for rest in accepted_by_both(to, other)]
                     + [(a + rest, rest) for a, to in chars for rest in accepted_by_both(to, state, a)])
        leads.append(bool(edits[-1]) or any(leads[to] for to in arcs.values()))
    paths = [(len(states) - 1, "")]
    while paths:
        state, read = paths.pop()
        if leads[state]:
            yield from ((read + a, read + b, len(read)) for a, b in edits[state])
            paths += [(to, read + char) for char, to in states[state][1].items()]


def _by_initial_state(words: DataFrame) -> DataFrame:
    """Each word's places: head and tail it must share, the part between, and how the pairs there may use it.

    The edit lies in the first ``width`` characters between them.
    ``as_short`` and ``as_long`` say whether the word may be the shorter (or an
    equally long) and the longer word of a pair.
    """
    word, found, cut = F.col("word"), None, 0
    part = lambda start, end: F.substring(word, F.lit(start + 1), F.lit(end - start))
    rest = lambda start: F.substring(word, F.lit(start + 1), F.char_length(word))
    while True:
        grouped = words.withColumn("head", part(0, cut))
        # At most one head for every GROUP words, so this is small beside them.
        large = bounded_broadcast(stored(grouped.groupBy("head").count().where(F.col("count") > GROUP).select("head"), "heads"))
        whole = grouped.join(large, "head", "left_anti").select(
            "head", F.lit("").alias("tail"), F.lit(ANYWHERE).alias("width"), rest(cut).alias("part"), "n",
            F.lit(True).alias("as_short"), F.lit(True).alias("as_long"))
        found = whole if found is None else found.unionByName(whole)
        words = stored(grouped.join(large, "head", "left_semi").select("word", "n"), "words")
        if words.isEmpty():
            return found
        end = cut + WINDOW
        ends_here = F.char_length(word) <= end
        place = lambda size, as_short, as_long: F.struct(
            part(0, cut).alias("head"), rest(end + size).alias("tail"), F.lit(WINDOW).alias("width"),
            part(cut, end + size).alias("part"), "n", as_short.alias("as_short"), as_long.alias("as_long"))
        found = found.unionByName(words.select(F.inline(F.filter(F.array(
            place(0, F.lit(True), ends_here), place(1, F.lit(False), ~ends_here)), lambda x: x.as_short | x.as_long))))
        cut = end


def near_words(words: DataFrame) -> DataFrame:
    """word, near and near_n for every two of ``words`` (word, n) that are exactly one edit apart, both ways round."""
    def pairs(frames: Iterator[pd.DataFrame]) -> Iterator[tuple[str, int, str, int]]:
        rows = (row for frame in frames for row in frame.itertuples(index=False, name=None))
        for (head, tail, width), group in groupby(rows, itemgetter(0, 1, 2)):
            words = {part: uses for _, _, _, part, *uses in group}
            for a, b, at in one_edit_pairs(sorted(words)) if len(words) > 1 else ():
                (a_n, a_short, a_long), (b_n, b_short, _) = words[a], words[b]
                if b_short and (a_short if len(a) == len(b) else a_long) and at < width:
                    yield head + a + tail, a_n, head + b + tail, b_n

    def compose(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for some in batched(pairs(frames), 10_000):
            yield pd.DataFrame(some, columns=["word", "n", "near", "near_n"])

    key = ["head", "tail", "width"]
    placed = _by_initial_state(words).repartition(*key).sortWithinPartitions(*key)
    both = placed.mapInPandas(compose, "word string, n long, near string, near_n long")
    return both.select(F.inline(F.array(
        F.struct("word", "near", "near_n"), F.struct(F.col("near").alias("word"), F.col("word").alias("near"),
                                                      F.col("n").alias("near_n")))))


def _with_roots(words: DataFrame) -> DataFrame:
    """Adds the word at the end of each chain of forms; the steps double, so a chain takes few joins."""
    ends = stored(words.where("form is not null").select("word", F.col("form").alias("root")), "roots")
    while True:
        further = stored(ends.join(ends.select(F.col("word").alias("root"), F.col("root").alias("next")), "root", "left"),
                         "roots")
        if further.where("next is not null").isEmpty():
            break
        ends = further.select("word", F.coalesce("next", "root").alias("root"))
    return words.join(ends, "word", "left").withColumn("root", F.coalesce("root", "word"))


def variant_groups(words: DataFrame, times: int = 2) -> DataFrame:
    """Each of ``words`` (word, n; distinct) with its number of near words, its form and its root.

    The form is the near word with the largest n (of equal ones the first in
    code-point order), if that is at least ``times`` the word's own. The root is
    where the forms lead; a word without a form is its own. No words give no rows.
    """
    words = stored(words.select("word", "n"), "words")
    best = F.min(F.when(F.col("near").isNotNull(), F.struct((-F.col("near_n")).alias("n"), "near")))
    found = (near_words(words).unionByName(words, allowMissingColumns=True).groupBy("word")
             .agg(F.max("n").alias("n"), F.count("near").alias("n_near"), best.alias("best")))
    has_form = -F.col("best.n") >= times * F.col("n")
    forms = stored(found.select("word", "n", "n_near", F.when(has_form, F.col("best.near")).alias("form"),
                                F.when(has_form, -F.col("best.n")).alias("form_n")), "forms")
    return _with_roots(forms).select("word", "form", "root", "n", "n_near", "form_n")
