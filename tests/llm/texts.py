"""Text data and helpers for tests. All texts are synthetic."""

import random
import re

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

SYLLABLES = {
    "en": "th er an wh ing ed ly sh on re st ea".split(),
    "de": "sch ung keit ber ä ü zu ach ge tz ein pf".split(),
    "ru": "ст но то на ен ов ни ра во ко пр ли".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    "Two WORDS",
    "1234 5678 !!!",
    "é  x y 😀\x00z",
    "́",
    "x" * 70_000,
]


def make_words(seed, count, lang="en"):
    rng = random.Random(f"{seed} {lang}")
    return [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(count)
    ]


def make_prose(seed, count, lang="en"):
    """Generate `count` random words, grouped into sentences of up to twelve words."""
    words = make_words(seed, count, lang)
    return " ".join(
        " ".join(words[i : i + 12]).capitalize() + "." for i in range(0, count, 12)
    )


def apply_random_edits(words, seed, n_edits):
    """Return a copy of `words` with random substitutions, insertions and deletions."""
    rng, words = random.Random(seed), list(words)
    for edit in range(n_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + 1] = rng.choice(
            [[f"new{seed}x{edit}"], [words[pos], f"new{seed}x{edit}"], []]
        )
    return words


def split_words(text):
    """Split text on ASCII whitespace, lowercasing only ASCII letters."""
    return [
        word.encode().lower().decode()
        for word in re.findall(r"[^\x20\x09-\x0d]+", text or "")
    ]


def shingle_set(words, width):
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, min(len(words), 1)))
    }


def documents(spark, texts, lang="en"):
    """Build a documents DataFrame from texts (using the index as `doc_id`) or `(doc_id, text[, lang])` tuples."""
    rows = [
        (*entry, lang)[:3] if isinstance(entry, tuple) else (i, entry, lang)
        for i, entry in enumerate(texts)
    ]
    return spark.createDataFrame(
        [(*row, "web", len(row[1] or "")) for row in rows], DOCUMENTS_SCHEMA
    ).coalesce(2)


def with_conflicting_columns(df, *names):
    """Add columns whose names collide with an operator's own, plus one whose name needs quoting."""
    return df.selectExpr("*", *(f"'mine' AS {name}" for name in (*names, "`a.b`")))
