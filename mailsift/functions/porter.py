"""M. F. Porter's 1980 suffix-stripping algorithm, as published.

"An algorithm for suffix stripping", Program 14(3), 1980, pp. 130-137.
No later extensions are applied.  A letter is a vowel when it is a, e, i, o
or u, or a y that follows a consonant; every other letter, non-ASCII
letters included, is a consonant.  Words of one or two letters are left as
they are.

Within each step only the rule with the longest matching suffix is tried;
if its condition fails the step changes nothing.
"""

from __future__ import annotations

_VOWELS = frozenset("aeiou")


def _consonants(word: str) -> list[bool]:
    """Whether each letter is a consonant, in one pass from the left."""
    found: list[bool] = []
    for ch in word:
        found.append(ch not in _VOWELS if ch != "y" else not found or not found[-1])
    return found


def _measure(stem: str) -> int:
    """m in [C](VC){m}[V]."""
    kinds = _consonants(stem)
    return sum(now and not before for before, now in zip(kinds, kinds[1:], strict=False))


def _has_vowel(stem: str) -> bool:
    return not all(_consonants(stem))


def _ends_double_consonant(stem: str) -> bool:
    return len(stem) >= 2 and stem[-1] == stem[-2] and _consonants(stem)[-1]


def _ends_cvc(stem: str) -> bool:
    """*o: consonant-vowel-consonant, the last not w, x or y."""
    if len(stem) < 3:
        return False
    return _consonants(stem)[-3:] == [True, False, True] and stem[-1] not in "wxy"


# Step 2 and step 3 rules of the paper: (suffix, replacement), applied when
# the remaining stem has m > 0.
STEP2_RULES = [
    ("ational", "ate"), ("tional", "tion"), ("enci", "ence"), ("anci", "ance"),
    ("izer", "ize"), ("abli", "able"), ("alli", "al"), ("entli", "ent"),
    ("eli", "e"), ("ousli", "ous"), ("ization", "ize"), ("ation", "ate"),
    ("ator", "ate"), ("alism", "al"), ("iveness", "ive"), ("fulness", "ful"),
    ("ousness", "ous"), ("aliti", "al"), ("iviti", "ive"), ("biliti", "ble"),
]
STEP3_RULES = [
    ("icate", "ic"), ("ative", ""), ("alize", "al"), ("iciti", "ic"),
    ("ical", "ic"), ("ful", ""), ("ness", ""),
]
# Step 4 suffixes of the paper, removed when the remaining stem has m > 1
# ("ion" also needs the stem to end in s or t).
STEP4_SUFFIXES = [
    "al", "ance", "ence", "er", "ic", "able", "ible", "ant", "ement", "ment",
    "ent", "ion", "ou", "ism", "ate", "iti", "ous", "ive", "ize",
]


def _longest(word: str, suffixes) -> str | None:
    best = None
    for s in suffixes:
        if word.endswith(s) and (best is None or len(s) > len(best)):
            best = s
    return best


def _step1a(w: str) -> str:
    if w.endswith("sses"):
        return w[:-2]
    if w.endswith("ies"):
        return w[:-2]
    if w.endswith("ss"):
        return w
    if w.endswith("s"):
        return w[:-1]
    return w


def _step1b(w: str) -> str:
    if w.endswith("eed"):
        return w[:-1] if _measure(w[:-3]) > 0 else w
    for suffix in ("ed", "ing"):
        if w.endswith(suffix):
            stem = w[: -len(suffix)]
            if not _has_vowel(stem):
                return w
            if stem.endswith(("at", "bl", "iz")):
                return stem + "e"
            if _ends_double_consonant(stem) and stem[-1] not in "lsz":
                return stem[:-1]
            if _measure(stem) == 1 and _ends_cvc(stem):
                return stem + "e"
            return stem
    return w


def _step1c(w: str) -> str:
    if w.endswith("y") and _has_vowel(w[:-1]):
        return w[:-1] + "i"
    return w


def _replace_rules(w: str, rules) -> str:
    suffix = _longest(w, [s for s, _ in rules])
    if suffix is None:
        return w
    stem = w[: -len(suffix)]
    if _measure(stem) > 0:
        return stem + dict(rules)[suffix]
    return w


def _step4(w: str) -> str:
    suffix = _longest(w, STEP4_SUFFIXES)
    if suffix is None:
        return w
    stem = w[: -len(suffix)]
    if _measure(stem) <= 1:
        return w
    if suffix == "ion" and not stem.endswith(("s", "t")):
        return w
    return stem


def _step5(w: str) -> str:
    if w.endswith("e"):
        stem = w[:-1]
        m = _measure(stem)
        if m > 1 or (m == 1 and not _ends_cvc(stem)):
            w = stem
    if w.endswith("ll") and _measure(w) > 1:
        w = w[:-1]
    return w


_CACHE: dict[str, str] = {}
_CACHE_LIMIT = 200_000


def stem(word: str) -> str:
    """Porter stem of a lower-case word (memoized per process)."""
    hit = _CACHE.get(word)
    if hit is not None:
        return hit
    out = _stem(word)
    if len(_CACHE) >= _CACHE_LIMIT:
        _CACHE.clear()
    _CACHE[word] = out
    return out


def _stem(word: str) -> str:
    if len(word) <= 2:
        return word
    w = _step1a(word)
    w = _step1b(w)
    w = _step1c(w)
    w = _replace_rules(w, STEP2_RULES)
    w = _replace_rules(w, STEP3_RULES)
    w = _step4(w)
    w = _step5(w)
    return w
