"""The Snowball English stemmer (Porter2), implemented as a chain of regex replacements.

Each step inserts a marker before its longest matching suffix, then applies the first rule whose
pattern matches the text before the marker. A consonant ``y`` is temporarily encoded as ``Y``.
The expression chain is long, so stem distinct words rather than every occurrence.
"""

from __future__ import annotations

from itertools import chain
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    create_map,
    length,
    lit,
    regexp_replace,
    replace,
    translate,
    when,
)

_VOWEL = "[aeiouy]"
_CONSONANT = "[^aeiouy|]"
_SYLLABLE = f"{_CONSONANT}*{_VOWEL}+{_CONSONANT}"
_FIRST_SYLLABLE = f"(?>gener|commun|arsen|{_SYLLABLE})"
_R1 = f"{_FIRST_SYLLABLE}.*"
_R2 = f"{_FIRST_SYLLABLE}(?>{_SYLLABLE}).*"
_HAS_VOWEL = f"{_CONSONANT}*{_VOWEL}.*"
_SHORT_SYLLABLE = rf"{_CONSONANT}{_VOWEL}[^aeiouywxY]|\A{_VOWEL}{_CONSONANT}"
_ED_OR_ING = "ed edly ing ingly"

# The algorithm's exception words, mapped to their stems.
_IRREGULAR = {
    "skis": "ski",
    "skies": "sky",
    "dying": "die",
    "lying": "lie",
    "tying": "tie",
    "idly": "idl",
    "gently": "gentl",
    "ugly": "ugli",
    "early": "earli",
    "only": "onli",
    "singly": "singl",
    **{word: word for word in "sky news howe atlas cosmos bias andes".split()},
    **{
        word + suffix: word
        for word in "inning outing canning herring earring proceed exceed succeed".split()
        for suffix in ("", "s")
    },
}


class _Rule(NamedTuple):
    suffixes: str
    before: str
    result: str = "$1"


_STEPS = [
    [
        _Rule("sses", ".*", "$1ss"),
        _Rule("ied ies", "..+", "$1i"),
        _Rule("ied ies", ".?", "$1ie"),
        _Rule("s", f"{_HAS_VOWEL}[^us]"),
    ],
    [
        _Rule("eed eedly", _R1, "$1ee"),
        _Rule(_ED_OR_ING, f"{_HAS_VOWEL}(?<=at|bl|iz)", "$1e"),
        _Rule(_ED_OR_ING, rf"({_HAS_VOWEL}([bdfgmnprt]))\3", "$2"),
        _Rule(_ED_OR_ING, f"{_FIRST_SYLLABLE}(?<={_SHORT_SYLLABLE})", "$1e"),
        _Rule(_ED_OR_ING, _HAS_VOWEL),
    ],
    [_Rule("y Y", f".+{_CONSONANT}", "$1i")],
    [
        _Rule("tional", _R1, "$1tion"),
        _Rule("enci", _R1, "$1ence"),
        _Rule("anci", _R1, "$1ance"),
        _Rule("abli", _R1, "$1able"),
        _Rule("entli", _R1, "$1ent"),
        _Rule("izer ization", _R1, "$1ize"),
        _Rule("ational ation ator", _R1, "$1ate"),
        _Rule("alism aliti alli", _R1, "$1al"),
        _Rule("fulness fulli", _R1, "$1ful"),
        _Rule("ousli ousness", _R1, "$1ous"),
        _Rule("iveness iviti", _R1, "$1ive"),
        _Rule("biliti bli", _R1, "$1ble"),
        _Rule("ogi", f"{_R1}(?<=l)", "$1og"),
        _Rule("lessli", _R1, "$1less"),
        _Rule("li", f"{_R1}(?<=[cdeghkmnrt])"),
    ],
    [
        _Rule("tional", _R1, "$1tion"),
        _Rule("ational", _R1, "$1ate"),
        _Rule("alize", _R1, "$1al"),
        _Rule("icate iciti ical", _R1, "$1ic"),
        _Rule("ful ness", _R1),
        _Rule("ative", _R2),
    ],
    [
        _Rule(
            "al ance ence er ic able ible ant ement ment ent ism ate iti ous ive ize",
            _R2,
        ),
        _Rule("ion", f"{_R2}(?<=[st])"),
    ],
    [
        _Rule("e", _R2),
        _Rule("e", f"{_R1}(?<!{_SHORT_SYLLABLE})"),
        _Rule("l", f"{_R2}(?<=l)"),
    ],
]


def english_stem(word: Column) -> Column:
    """Return the stem of a lowercase alphanumeric word."""
    stem = regexp_replace(word, rf"(\A|{_VOWEL})y", "$1Y")
    for rules in _STEPS:
        suffixes = "|".join(rule.suffixes.replace(" ", "|") for rule in rules)
        stem = regexp_replace(stem, rf"(?:{suffixes})\z", "|$0")
        for rule in rules:
            pattern = rf"\A({rule.before})\|(?:{rule.suffixes.replace(' ', '|')})\z"
            stem = regexp_replace(stem, pattern, rule.result)
        stem = replace(stem, lit("|"))
    irregular_stems = create_map(*map(lit, chain.from_iterable(_IRREGULAR.items())))
    short_word = when(length(word) <= 2, word)
    return coalesce(irregular_stems[word], short_word, translate(stem, "Y", "y"))
