"""A small table of made-up addresses that people would allow or block, to train the URL filter from.

What a site is about shows in its host's name.  Language and page number are the same on both sides, so they teach nothing.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame, SparkSession

#: What blocked sites are about: betting, adult content, advertising, fraud and junk.
BLOCKED = """adult ads bets betting bingo casino clickbait dating escort fake gambling jackpot lottery malware phishing pharmacy
pills poker popup porn roulette scam sex slots spam spyware tracker viagra warez xxx""".split()
#: What allowed sites are about.
ALLOWED = """academy archive astronomy atlas bakery bicycle botany bridge choir clinic council crafts cycling diary dictionary garden
geography hiking history journal kitchen library maps museum music news notes orchestra painting parish physics poetry radio
recipes research school science sport theatre travel university weather wiki""".split()
#: Words that either kind puts beside its topic.
EITHER = """best cheap club daily farm free fresh home live local my new one online open pro quick shop star super the top track
win world""".split()
#: Parts of names that say nothing, as of people, towns and firms.
SYLLABLES = "an be co da el fa go he in ka lo ma no or pe ri sa the ti un ve wa".split()


def labelled_addresses(spark: SparkSession, partners: int = 8) -> DataFrame:
    """``host``, ``path`` and ``blocked``: every topic with ``partners`` of the other words, and as many names that say nothing."""
    names = []
    for blocked, topics in ((True, BLOCKED), (False, ALLOWED)):
        for i, topic in enumerate(topics):
            for k in range(partners):
                other = EITHER[(3 * i + 7 * k) % len(EITHER)]
                names.append((f"{topic}-{other}" if k % 2 else f"{other}-{topic}", blocked))
    names += [(f"{a}{b}{a if len(a + b) % 2 else ''}{c}", False) for a, b, c in product(SYLLABLES[::2], SYLLABLES, SYLLABLES[1::5])]
    prefixes, ends, languages = ("", "www.", "m.", "blog."), ("com", "net", "org"), ("en", "de", "fr", "es")
    rows = [(f"{prefixes[i % 4]}{name}.example.{ends[i % 3]}", f"/{languages[i // 4 % 4]}/{i * 37 % 9000}", blocked)
            for i, (name, blocked) in enumerate(names)]
    return spark.createDataFrame(rows, "host string, path string, blocked boolean")
