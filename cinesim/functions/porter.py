"""Porter suffix-stripping stemmer, extended variant.

Implements the rules of M. F. Porter, "An algorithm for suffix stripping",
Program 14(3), 1980, together with the widely used extensions to it:

* words of one or two characters are left alone;
* a handful of irregular forms map to fixed stems;
* in four-letter words ``ies`` and ``ied`` become ``ie``; other ``ied`` become ``i``;
* step 1c turns a final ``y`` into ``i`` only after a consonant that is not the
  first letter;
* step 2 uses ``bli -> ble`` instead of ``abli -> able``, tries ``alli -> al``
  first (and then re-runs step 2), and adds ``fulli -> ful`` and ``logi -> log``;
* the consonant-vowel-consonant ending test also accepts a two-letter
  vowel-consonant word.

This is a small per-token helper.  Spark applies it to whole documents in
Arrow batches (see :mod:`cinesim.functions.stemming`); nothing here touches Spark.
"""

from __future__ import annotations

# Irregular forms and the stems they map to (a word listed under its own stem is
# left unchanged).
IRREGULAR_FORMS = {
    "sky": ["sky", "skies"],
    "die": ["dying"],
    "lie": ["lying"],
    "tie": ["tying"],
    "news": ["news"],
    "inning": ["innings", "inning"],
    "outing": ["outings", "outing"],
    "canning": ["cannings", "canning"],
    "howe": ["howe"],
    "proceed": ["proceed"],
    "exceed": ["exceed"],
    "succeed": ["succeed"],
}

_IRREGULAR = {form: stem for stem, forms in IRREGULAR_FORMS.items() for form in forms}
_VOWELS = frozenset("aeiou")


def _consonant(w: str, i: int) -> bool:
    ch = w[i]
    if ch in _VOWELS:
        return False
    if ch == "y":
        # 'y' is a consonant at the start or after a vowel, a vowel after a consonant.
        return i == 0 or not _consonant(w, i - 1)
    return True


def _measure(w: str) -> int:
    """Number of vowel-consonant transitions, the m of [C](VC)^m[V]."""
    m = 0
    prev_vowel = False
    for i in range(len(w)):
        is_vowel = not _consonant(w, i)
        if prev_vowel and not is_vowel:
            m += 1
        prev_vowel = is_vowel
    return m


def _has_vowel(w: str) -> bool:
    return any(not _consonant(w, i) for i in range(len(w)))


def _double_consonant(w: str) -> bool:
    return len(w) >= 2 and w[-1] == w[-2] and _consonant(w, len(w) - 1)


def _cvc(w: str) -> bool:
    n = len(w)
    if n >= 3:
        return (
            _consonant(w, n - 3)
            and not _consonant(w, n - 2)
            and _consonant(w, n - 1)
            and w[-1] not in "wxy"
        )
    return n == 2 and not _consonant(w, 0) and _consonant(w, 1)


def _m_pos(stem: str) -> bool:
    return _measure(stem) > 0


def _m_gt1(stem: str) -> bool:
    return _measure(stem) > 1


def _first_rule(w: str, rules) -> str:
    """Apply the first rule whose suffix matches; if its condition fails, stop."""
    for suffix, repl, cond in rules:
        if w.endswith(suffix):
            stem = w[: len(w) - len(suffix)]
            if cond is None or cond(stem):
                return stem + repl
            return w
    return w


def _step1a(w: str) -> str:
    if len(w) == 4 and w.endswith("ies"):
        return w[:-3] + "ie"
    return _first_rule(w, (("sses", "ss", None), ("ies", "i", None), ("ss", "ss", None), ("s", "", None)))


def _step1b(w: str) -> str:
    if w.endswith("ied"):
        return w[:-3] + ("ie" if len(w) == 4 else "i")
    if w.endswith("eed"):
        stem = w[:-3]
        return stem + "ee" if _measure(stem) > 0 else w
    base = None
    for suffix in ("ed", "ing"):
        if w.endswith(suffix):
            if _has_vowel(w[: len(w) - len(suffix)]):
                base = w[: len(w) - len(suffix)]
            break
    if base is None:
        return w
    for suffix, repl in (("at", "ate"), ("bl", "ble"), ("iz", "ize")):
        if base.endswith(suffix):
            return base[: len(base) - len(suffix)] + repl
    if _double_consonant(base):
        return base[:-1] if base[-1] not in "lsz" else base
    if _measure(base) == 1 and _cvc(base):
        return base + "e"
    return base


def _step1c(w: str) -> str:
    if w.endswith("y") and len(w) > 2 and _consonant(w, len(w) - 2):
        return w[:-1] + "i"
    return w


_STEP2 = (
    ("ational", "ate"),
    ("tional", "tion"),
    ("enci", "ence"),
    ("anci", "ance"),
    ("izer", "ize"),
    ("bli", "ble"),
    ("alli", "al"),
    ("entli", "ent"),
    ("eli", "e"),
    ("ousli", "ous"),
    ("ization", "ize"),
    ("ation", "ate"),
    ("ator", "ate"),
    ("alism", "al"),
    ("iveness", "ive"),
    ("fulness", "ful"),
    ("ousness", "ous"),
    ("aliti", "al"),
    ("iviti", "ive"),
    ("biliti", "ble"),
    ("fulli", "ful"),
)


def _step2(w: str) -> str:
    if w.endswith("alli") and _measure(w[:-4]) > 0:
        return _step2(w[:-4] + "al")
    rules = [(s, r, _m_pos) for s, r in _STEP2]
    # 'logi' -> 'log' counts the 'l' as part of the stem.
    rules.append(("logi", "log", lambda stem: _measure(w[:-3]) > 0))
    return _first_rule(w, rules)


_STEP3 = tuple(
    (s, r, _m_pos)
    for s, r in (
        ("icate", "ic"),
        ("ative", ""),
        ("alize", "al"),
        ("iciti", "ic"),
        ("ical", "ic"),
        ("ful", ""),
        ("ness", ""),
    )
)

_STEP4 = tuple(
    (s, "", _m_gt1 if s != "ion" else (lambda stem: _measure(stem) > 1 and stem[-1:] in ("s", "t")))
    for s in (
        "al", "ance", "ence", "er", "ic", "able", "ible", "ant", "ement", "ment", "ent",
        "ion", "ou", "ism", "ate", "iti", "ous", "ive", "ize",
    )
)


def _step5(w: str) -> str:
    if w.endswith("e"):
        stem = w[:-1]
        m = _measure(stem)
        if m > 1 or (m == 1 and not _cvc(stem)):
            w = stem
    if w.endswith("ll") and _measure(w[:-1]) > 1:
        w = w[:-1]
    return w


def stem(word: str) -> str:
    """Stem one lower-case token; punctuation attached to it stays part of it."""
    w = word.lower()
    if word in _IRREGULAR:
        return _IRREGULAR[w]
    if len(word) <= 2:
        return w
    w = _step1a(w)
    w = _step1b(w)
    w = _step1c(w)
    w = _step2(w)
    w = _first_rule(w, _STEP3)
    w = _first_rule(w, _STEP4)
    return _step5(w)


def stem_text(text: str | None, memo: dict | None = None) -> str | None:
    """Split on white space, stem each token, and rejoin with single spaces.

    ``memo`` maps tokens already seen to their stems; corpus tokens repeat
    heavily, so callers pass one dictionary per batch of documents.
    """
    if text is None:
        return None
    if memo is None:
        memo = {}
    out = []
    for t in text.split():
        s = memo.get(t)
        if s is None:
            s = memo[t] = stem(t)
        out.append(s)
    return " ".join(out)
