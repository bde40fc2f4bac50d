import random
import re
from collections import Counter

from cyclescope.llm.collocations import find_collocations


def expected(rows, least, top, absorbed=50):
    """The same from the definition, phrase by phrase."""
    count, total = Counter(), Counter()
    for lang, text in rows:
        lang = lang or "und"
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            count.update((lang, *words[i:i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1))
    found = {}
    for (lang, *words), a in count.items():
        if len(words) < 2 or a < least:
            continue
        if any(other[0] == lang and len(other) == 4 and len(words) == 2 and f >= least and 100 * f >= absorbed * a
               and tuple(words) in (other[1:3], other[2:4]) for other, f in count.items()):
            continue
        cuts = []
        for k in range(1, len(words)):
            left, right = count[(lang, *words[:k])], count[(lang, *words[k:])]
            cuts.append((1000000 * a * a // (left * right), k, left, right))
        score, _, left, right = min(cuts)
        found.setdefault(lang, []).append((-score, -a, " ".join(words).encode(), left, right))
    return sorted((lang, rank, phrase.decode(), -a, left, right, total[lang], -score)
                  for lang, ranked in found.items()
                  for rank, (score, a, phrase, left, right) in enumerate(sorted(ranked)[:top], 1))


def table(spark, rows):
    return spark.createDataFrame([(lang, text, "x", 1) for lang, text in rows],
                                 "lang string, text string, phrase string, n int")


def test_equals_counting_by_hand(spark):
    draw = random.Random(5)
    words = ["the", "The", "of", "new", "york", "über", "éa", "x-y", "a", "b"]
    marks = [" ", " ", " ", "  ", "\t", ", ", ".", "\n", " \x0b", "! "]
    rows = [(draw.choice(["en", "de", None, "en"]), "".join(
        draw.choices(words, range(10, 0, -1))[0] + draw.choice(marks) for _ in range(draw.randrange(80)))) for _ in range(150)]
    rows += [(None, None), ("fr", ""), ("fr", " ., "), ("en", "in new york " * 3000), ("de", "word"), rows[0], rows[0]]
    for least, top in ((10, 2000), (3, 7), (40, 2000)):
        got = sorted(tuple(r) for r in find_collocations(table(spark, rows), least, top).collect())
        assert got == expected(rows, least, top)
        assert got


def test_runs_that_span_many_tasks(spark):
    # One first word and one last word in nearly every phrase, over more tasks than there are other words.
    rows = [("en", f"the w{i} of. w{i} the w{i % 7}, of the of") for i in range(60) for _ in range(3)]
    partitions = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "50")
        got = sorted(tuple(r) for r in find_collocations(table(spark, rows), 3, 500).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
    assert got == expected(rows, 3, 500)


def test_no_documents(spark):
    assert find_collocations(table(spark, [])).collect() == []
    assert find_collocations(table(spark, [("en", None), (None, "one")])).collect() == []
