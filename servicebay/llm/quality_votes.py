"""Quality of documents by weak supervision, in built-in functions only.

Each rule votes for a text (1), against it (-1) or abstains (0).  No labels are needed: an
expectation-maximisation over the counts of all vote patterns estimates how often each rule gives
each vote on good and on bad texts, and every document gets the posterior probability that it is
good.  How much a vote weighs depends on how well its rule agrees with the others over the whole
table, so one doubtful signal does not reject a text.  Bad texts come in kinds that different rules
notice; to keep one kind from being taken for good, no rule may vote against more than
``MAX_WRONG`` of the good texts.  A rule that is the only one against more texts than that, as against
a clean group with a habit it dislikes, is doubtful: its votes against count where another rule agrees.

All signals come from the whole text within its row, in time near to linear in its length, so no
text is shuffled and no source or passage can gather in one task.  The fit reads at most
3^rules patterns, whatever the size of the table.

Defined cases: a null or empty text has no words and fails the fixed rule; rows are judged one by
one, so repeated rows share a verdict; an empty table gives an empty result.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import materialize
from .texts import SPACE, let, text_or_empty, unused_name, words_of

SIGNALS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
    "n_stutters",
    "n_letters_digits",
    "n_capitals",
]
WINDOW = 5
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
MAX_WRONG = 0.02
VOTES = (1, 0, -1)


def _repeated_words(hashes: Column) -> Column:
    """Number of words inside windows of five words that occur twice or more in the text."""

    def covered(windows: Column) -> Column:
        placed = F.sort_array(F.transform(windows, lambda w, i: F.struct(w.alias("w"), i.alias("i"))))

        def starts(ordered: Column) -> Column:
            again = F.filter(
                ordered,
                lambda x, i: (x["w"] == F.get(ordered, i - 1)["w"]).eqNullSafe(True)
                | (x["w"] == F.get(ordered, i + 1)["w"]).eqNullSafe(True),
            )
            return F.sort_array(F.transform(again, lambda x: x["i"]))

        def total(begins: Column) -> Column:
            new = F.transform(begins, lambda b, i: F.least(F.lit(WINDOW), F.coalesce(F.get(begins, i + 1) - b, F.lit(WINDOW))))
            return F.aggregate(new, F.lit(0).cast("long"), lambda a, n: a + n)

        # Most texts repeat no window, which a count of distinct windows shows without sorting.
        return F.when(F.size(F.array_distinct(windows)) == F.size(windows), F.lit(0).cast("long")).otherwise(
            let(let(placed, starts), total)
        )

    windows = F.transform(
        F.sequence(F.lit(0), F.size(hashes) - WINDOW), lambda i: F.xxhash64(*[F.get(hashes, i + k) for k in range(WINDOW)])
    )
    return F.when(F.size(hashes) >= WINDOW, let(windows, covered)).otherwise(F.lit(0).cast("long"))


def quality_signals(text: str | Column) -> Column:
    """What the rules look at, as one struct of whole numbers named as in ``SIGNALS``."""
    text = text_or_empty(text)

    def without(pattern: str) -> Column:
        return F.length(F.regexp_replace(text, pattern, ""))

    lines = F.filter(F.split(text, "\n"), lambda line: F.regexp_replace(line, SPACE, "") != "")

    def by_words(words: Column) -> Column:
        def by_hash(hashes: Column) -> Column:
            stutters = F.filter(hashes, lambda h, i: (h == F.get(hashes, i - 1)).eqNullSafe(True))
            return F.struct(_repeated_words(hashes).alias("repeated"), F.size(stutters).alias("stutters"))

        return F.struct(
            F.size(words).alias("words"),
            F.length(F.array_join(words, "")).alias("chars"),
            let(F.transform(words, lambda w: F.xxhash64(w)), by_hash).alias("runs"),
        )

    def assemble(w: Column) -> Column:
        values = [
            w["words"],
            w["chars"],
            without(r"[^#*$%&|<>]+"),
            let(lines, lambda x: F.size(x)),
            let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))),
            w["runs"]["repeated"],
            w["runs"]["stutters"],
            without(r"[^\p{L}\p{M}\p{N}]+"),  # many scripts write vowels as combining marks
            without(r"\P{Lu}+"),
        ]
        return F.struct(*[v.cast("long").alias(n) for v, n in zip(values, SIGNALS)])

    return let(let(words_of(text), by_words), assemble)


def _vote(against: Column, in_favour: Column) -> Column:
    return F.when(against, -1).when(in_favour, 1).otherwise(0)


def rule_votes(signals: str) -> dict[str, Column]:
    """The votes of all rules on a column of signals."""
    s = {name: F.col(signals)[name] for name in SIGNALS}
    return {
        "symbols": _vote(s["n_symbols"] * 10 > s["n_words"], s["n_symbols"] == 0),
        "repeated_windows": _vote(s["n_repeat_words"] * 5 > s["n_words"], s["n_repeat_words"] * 20 <= s["n_words"]),
        "repeated_lines": _vote(
            (s["n_lines"] > 2) & (s["n_dup_lines"] * 10 > s["n_lines"] * 4), (s["n_lines"] > 2) & (s["n_dup_lines"] == 0)
        ),
        "stutters": _vote(s["n_stutters"] * 10 > s["n_words"], s["n_stutters"] * 50 <= s["n_words"]),
        "capitals": _vote(s["n_capitals"] * 10 > s["n_letters_digits"] * 4, s["n_capitals"] * 5 <= s["n_letters_digits"]),
        "letters_digits": _vote(s["n_letters_digits"] * 100 < s["word_chars"] * 90, s["n_letters_digits"] * 100 >= s["word_chars"] * 94),
    }


def base_failed(signals: str) -> Column:
    """The fixed rule: too short, or too much of the text is repeated."""
    words = F.col(signals)["n_words"]
    return (words < MIN_WORDS) | (F.col(signals)["n_repeat_words"] * 100 > words * MAX_REPEATED_PERCENT)


def _number_against(votes: dict[str, Column]) -> Column:
    return sum(((vote < 0).cast("int") for vote in votes.values()), F.lit(0))


def _counted(votes: dict[str, Column], doubtful: frozenset[str]) -> dict[str, Column]:
    """The votes, with abstentions where a doubtful rule is the only one against."""
    alone = _number_against(votes) == 1
    return {name: F.when(alone & (vote < 0), 0).otherwise(vote) if name in doubtful else vote for name, vote in votes.items()}


@dataclass(frozen=True)
class VoteModel:
    """Share of good texts, and per rule the chance of each vote on good and on bad texts."""

    good: float
    on_good: dict[str, dict[int, float]]
    on_bad: dict[str, dict[int, float]]
    #: Rules whose votes against count only where another rule is against the text too.
    doubtful: frozenset[str] = frozenset()

    def probability(self, votes: dict[str, Column]) -> Column:
        """Posterior probability that a text with these votes is good."""
        odds = F.lit(math.log(self.good / (1 - self.good)))
        for name, vote in _counted(votes, self.doubtful).items():
            gain = {v: math.log(self.on_good[name][v] / self.on_bad[name][v]) for v in VOTES}
            odds = odds + F.when(vote > 0, gain[1]).when(vote < 0, gain[-1]).otherwise(gain[0])
        return 1 / (1 + F.exp(-odds))


def _chances(counts: dict[int, float], most_against: float = 1.0) -> dict[int, float]:
    """Smoothed chance of each vote, with a limit on votes against."""
    total = sum(counts.values()) + len(VOTES)
    against = min((counts[-1] + 1) / total, most_against)
    rest = (1 - against) / (counts[1] + counts[0] + 2)
    return {1: (counts[1] + 1) * rest, 0: (counts[0] + 1) * rest, -1: against}


def fit_votes(docs: DataFrame, signals: str, iterations: int = 30) -> VoteModel:
    """Estimates how the rules vote from the votes on all rows of ``docs``.

    The start, in which votes against are rare on good texts and common on bad ones, fixes which of
    the two classes is the good one.
    """
    names = list(rule_votes(signals))
    patterns = (
        docs.select(*[vote.alias(name) for name, vote in rule_votes(signals).items()])
        .groupBy(*names)
        .agg(F.count("*").alias("rows"))
        .coalesce(1)
        .persist()
    )
    votes = {name: F.col(name) for name in names}
    against = _number_against(votes)
    alone = [F.sum(F.when((against == 1) & (votes[name] < 0), F.col("rows"))).alias(name) for name in names]
    try:
        lone = patterns.agg(F.sum(F.when(against <= 1, F.col("rows"))).alias("mostly good"), *alone).first().asDict()
        doubtful = frozenset(name for name in names if (lone[name] or 0) > MAX_WRONG * (lone["mostly good"] or 0))
        counted = _counted(votes, doubtful)
        model = VoteModel(
            0.9,
            dict.fromkeys(names, {1: 0.9, 0: 0.08, -1: 0.02}),
            dict.fromkeys(names, {1: 0.4, 0: 0.2, -1: 0.4}),
            doubtful,
        )
        weights = {"good": F.col("rows") * F.col("p"), "bad": F.col("rows") * (1 - F.col("p"))}
        sums = [
            F.sum(F.when(counted[name] == vote, weight)).alias(f"{name} {vote} {kind}")
            for name in names
            for vote in VOTES
            for kind, weight in weights.items()
        ]
        for _ in range(iterations):
            shares = patterns.withColumn("p", model.probability(votes))
            row = shares.agg(*[F.sum(w).alias(kind) for kind, w in weights.items()], *sums).first().asDict()
            n = {key: value or 0.0 for key, value in row.items()}
            count = {kind: {name: {v: n[f"{name} {v} {kind}"] for v in VOTES} for name in names} for kind in weights}
            before, model = model, VoteModel(
                (n["good"] + 9) / (n["good"] + n["bad"] + 10),
                {name: _chances(count["good"][name], MAX_WRONG) for name in names},
                {name: _chances(count["bad"][name]) for name in names},
                doubtful,
            )
            if abs(before.good - model.good) < 1e-6:
                break
    finally:
        patterns.unpersist()
    return model


def judge(signals: str, model: VoteModel) -> tuple[Column, Column]:
    """Columns for the posterior probability of quality and for the verdict."""
    probability = model.probability(rule_votes(signals))
    return probability, ~base_failed(signals) & (probability >= 0.5)


def keep_good(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that the fixed rule and the votes accept, with all their columns.

    The signals are stored beside the rows, so they are computed once and no row has to be found again.
    """
    signals = unused_name(docs, "signals")
    judged = materialize(docs.withColumn(signals, quality_signals(text_col)))
    _, kept = judge(signals, fit_votes(judged, signals))
    return judged.filter(kept).drop(signals)
