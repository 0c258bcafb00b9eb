"""A small corpus made up for the tests, with the rows that are hard to get right."""

import random
import re

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
SPACED = r"[^\x20\x09-\x0D]+"


def lower(text):
    """A-Z in lower case, all else as it is."""
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def words(text, pattern=SPACED):
    return re.findall(pattern, lower(text))


def sentence(rng, n, stem="w"):
    return " ".join(f"{stem}{rng.randrange(400)}" for _ in range(n))


def texts():
    rng = random.Random(7)
    base = sentence(rng, 200)
    edited = base.split()
    edited[50] = "changed"
    passage = sentence(rng, 90, "p")
    out = [
        None, "", "   \n\t ", "one", "two words", "É accents ÀÉ 中文 words",
        base, base, base.upper(), " ".join(edited), base + " " + sentence(rng, 20),
        sentence(rng, 60) + "\n" + passage + "\n" + sentence(rng, 60),
        sentence(rng, 80) + "\n" + passage + "\n" + sentence(rng, 10),
        "a" * 1500, "ab" * 900, passage + "\n" + passage,
        "Same line here.\nsame line here. \nother\nSame line here.", "  SAME LINE HERE.\nshort\nshort",
        sentence(rng, 6000), "say it again and again and again to me " * 12,
    ]
    return out + [sentence(rng, rng.randrange(1, 120), rng.choice("xyz")) for _ in range(40)]


def rows():
    return [(i, t, ("en", "de", None)[i % 3], f"src{i % 2}", len(t or "")) for i, t in enumerate(texts())]


def documents(spark):
    return spark.createDataFrame(rows(), SCHEMA).repartition(3)


def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)
