"""Quality rules as one table of thresholds, compiled into Spark expressions.

Everything is a projection over the text column with built-in functions: no
shuffle, no user function. A word is a run of characters other than space,
tab, line feed, vertical tab, form feed and carriage return; a line counts
only if it holds a word.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACES = " \t\n\u000b\f\r"
SYMBOLS = "#*$%&|<>"

#: Frequent words of prose, a line for each language.
STOP_WORDS = (
    "the", "of", "and", "to", "in", "that", "is", "with",
    "le", "la", "les", "de", "et", "un", "une", "que",
    "der", "die", "das", "und", "von", "den", "ist", "mit",
    "el", "los", "las", "y", "en", "por", "con", "se",
    "il", "di", "che", "della", "sono", "non", "per", "gli",
    "os", "uma", "não", "para", "com", "dos", "mais", "pelo",
    "het", "een", "van", "niet", "zijn", "voor", "dat", "met",
    "och", "att", "det", "som", "för", "är", "inte", "på",
    "nie", "się", "jest", "że", "oraz", "przez", "jak", "dla",
    "ve", "bir", "bu", "için", "ile", "olarak", "daha", "çok",
    "и", "в", "не", "на", "что", "с", "он", "как",
    "та", "що", "це", "від", "як", "для", "його", "до",
    "και", "το", "να", "του", "η", "της", "με", "που",
    "في", "من", "على", "أن", "إلى", "التي", "عن", "هذا",
    "של", "את", "על", "לא", "הוא", "זה", "עם", "כי",
    "के", "में", "है", "की", "और", "से", "का", "को",
)


@dataclass(frozen=True)
class Rule:
    """A text passes if the measure lies between the bounds, these included."""

    name: str
    measure: str  #: a field that ``_measures`` makes
    per: str | None = None  #: another one to divide it by
    low: float | None = None
    high: float | None = None

    def passes(self, measures: Column) -> Column:
        value = measures[self.measure] if self.per is None else F.try_divide(measures[self.measure], measures[self.per])
        passed = F.lit(True)
        if self.low is not None:
            passed = passed & (value >= self.low)
        if self.high is not None:
            passed = passed & (value <= self.high)
        return F.coalesce(passed, F.lit(False))


#: Base rules decide first; they have a column of their own in the result.
BASE_RULES = (
    Rule("length", "n_words", low=50),
    Rule("repeated_words", "n_repeat_words", per="n_words", high=0.5),
)
RULES = (
    Rule("word_length", "word_chars", per="n_words", low=2.5, high=12),
    Rule("symbols", "n_symbols", per="n_words", high=0.1),
    Rule("stop_words", "n_stop_words", low=2),
    Rule("repeated_lines", "n_dup_lines", per="n_lines", high=0.5),
    Rule("bullet_lines", "n_bullet_lines", per="n_lines", high=0.9),
    Rule("cut_lines", "n_cut_lines", per="n_lines", high=0.3),
    Rule("capitals", "n_capitals", per="word_chars", high=0.4),
)


def _using(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, wherever the optimizer may
    move the whole expression."""
    return F.transform(F.array(value), body)[0]


def _size(array: Column) -> Column:
    return F.size(array).cast("bigint")


def _removed(text: Column, characters: str) -> Column:
    return (F.length(text) - F.length(F.translate(text, characters, ""))).cast("bigint")


def _windows(hashes: Column) -> Column:
    """Hash and place of each window of three words, in order of the hash."""
    return F.sort_array(F.transform(
        F.slice(hashes, 1, F.greatest(F.size(hashes) - 2, F.lit(0))),
        lambda h, i: F.struct(F.xxhash64(h, F.get(hashes, i + 1), F.get(hashes, i + 2)).alias("h"), i.alias("i"))))


def _repeated_words(windows: Column) -> Column:
    """Words inside windows that occur twice or more.

    Equal windows are neighbours in ``windows``. The places found are then read
    in order, and each adds the words that the one before it does not cover.
    """
    found = F.sort_array(F.transform(F.filter(
        windows, lambda x, k: F.coalesce(x["h"] == F.get(windows, k - 1)["h"], F.lit(False))
        | F.coalesce(x["h"] == F.get(windows, k + 1)["h"], F.lit(False))), lambda x: x["i"]))
    return F.aggregate(
        found, F.struct(F.lit(0).cast("bigint").alias("words"), F.lit(-3).alias("last")),
        lambda s, i: F.struct((s["words"] + F.least(F.lit(3), i - s["last"])).alias("words"), i.alias("last")),
        lambda s: s["words"])


def _of_words(words: Column) -> Column:
    stops = F.array(*(F.lit(w) for s in STOP_WORDS for w in (s, s.capitalize())))
    repeated = _using(F.transform(words, lambda w: F.xxhash64(w)), lambda h: _using(_windows(h), _repeated_words))
    return F.struct(_size(words).alias("n"), _size(F.array_intersect(words, stops)).alias("stops"), repeated.alias("repeated"))


def _of_lines(lines: Column) -> Column:
    return F.struct(
        _size(lines).alias("n"), (_size(lines) - _size(F.array_distinct(lines))).alias("repeated"),
        _size(F.filter(lines, lambda x: x.rlike(r"^\s*[-*•]"))).alias("bullets"),
        _size(F.filter(lines, lambda x: x.rlike(r"(\.\.\.|…)\s*$"))).alias("cut"))


def _measures(text: Column) -> Column:
    words = F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda x: F.translate(x, SPACES, "") != "")
    return _using(F.struct(_using(words, _of_words).alias("w"), _using(lines, _of_lines).alias("l")), lambda m: F.struct(
        m["w"]["n"].alias("n_words"), (F.length(text) - _removed(text, SPACES)).alias("word_chars"),
        _removed(text, SYMBOLS).alias("n_symbols"),
        (F.length(text) - F.length(F.regexp_replace(text, r"\p{Lu}+", ""))).alias("n_capitals"),
        m["w"]["stops"].alias("n_stop_words"), m["w"]["repeated"].alias("n_repeat_words"),
        m["l"]["n"].alias("n_lines"), m["l"]["repeated"].alias("n_dup_lines"),
        m["l"]["bullets"].alias("n_bullet_lines"), m["l"]["cut"].alias("n_cut_lines")))


def verdict(text: Column, rules: tuple[Rule, ...] = RULES) -> Column:
    """Measures and verdict of a text as one struct.

    Its fields are the measures that rules can name, ``base_failed`` (a base
    rule failed) and ``kept`` (no rule failed). A missing text has no words
    and fails the base rules.
    """
    def judged(m: Column) -> Column:
        base, rest = F.lit(True), F.lit(True)
        for rule in BASE_RULES:
            base = base & rule.passes(m)
        for rule in rules:
            rest = rest & rule.passes(m)
        return F.struct(m.alias("measures"), (~base).alias("base_failed"), (base & rest).alias("kept"))

    return _using(_measures(F.coalesce(text, F.lit(""))), judged)


def judge(documents: DataFrame, text_column: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Measures and verdict of every document.

    Returns ``row`` (the input row as a struct, so its column names cannot
    clash), the measures, ``base_failed`` and ``kept``, one row per input row.
    """
    return documents.select(F.struct("*").alias("row"), verdict(F.col(text_column), rules).alias("v")).select(
        "row", "v.measures.*", "v.base_failed", "v.kept")


def keep_good(documents: DataFrame, text_column: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The documents that pass every rule."""
    return documents.where(verdict(F.col(text_column), rules)["kept"])
