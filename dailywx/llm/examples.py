"""Labelled pages and URLs that come with the library, for users who have none of their own.

They are invented by rule: the text extraction and the URL filter learn from them what surrounds an article, and which
words hosts of unwanted sites have.
"""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

WORDS = "river stone market window garden letter winter engine harbour paper morning village copper signal orchard".split()
#: Surroundings of an article: start and end of an element, and whether its parts are links.
AROUND = [
    ("<nav>", "</nav>", True), ("<div class='menu'>", "</div>", True), ("<div id='sidebar'>", "</div>", True),
    ("<aside>", "</aside>", False), ("<header>", "</header>", False), ("<footer>", "</footer>", False),
    ("<div class='footer'>", "</div>", False), ("<div class='ad'>", "</div>", False), ("<div class='advert banner'>", "</div>", False),
    ("<div class='cookie notice'>", "</div>", False), ("<form>", "</form>", False), ("<div class='comments'>", "</div>", False),
    ("<section id='comments'>", "</section>", False), ("<div class='related links'>", "</div>", True),
    ("<div class='share social'>", "</div>", True), ("<div class='newsletter popup'>", "</div>", False),
]
MAIN = [("<article>", "</article>"), ("<main>", "</main>"), ("<div class='content'>", "</div>"), ("<main><article>", "</article></main>"),
        ("<div id='post'><div class='entry'>", "</div></div>")]


def labelled_pages(spark: SparkSession, n: int = 300) -> DataFrame:
    """Invented pages (html, text) that put an article between menus, notices, comments and the like.

    Every fifth page has a short text only, straight inside the article, and few things around it or none.
    """
    made = random.Random(7)
    say = lambda most: " ".join(made.choices(WORDS, k=made.randint(1, most))).capitalize() + "."
    rows = []
    for i in range(n):
        around, short = [], i % 5 == 0
        for start, end, links in made.sample(AROUND, made.randint(0, 3) if short else 6):
            parts = [say(2 if links else 30) for _ in range(made.randint(1, 6))]
            if links:
                inner = "<ul>" + "".join(f"<li><a href='/x'>{p}</a></li>" for p in parts) + "</ul>"
            else:
                inner = made.choice([parts[0], "".join(f"<p>{p}</p>" for p in parts)])
            around.append(start + inner + end)
        blocks = [say(8)] + [say(made.choice([2, 8, 40, 120])) for _ in range(made.randint(0, 12))]
        body = f"<h1>{blocks[0]}</h1>"
        for block in blocks[1:]:
            tag = made.choice(["p", "p", "p", "p", "h2", "blockquote", "li", "pre"])
            body += f"<ul><li>{block}</li></ul>" if tag == "li" else f"<{tag}>{block}</{tag}>"
        if short:
            blocks = [say(made.choice([2, 8, 40]))]
            body = blocks[0]
        start, end = made.choice(MAIN)
        rows.append((f"<html><body>{''.join(around[:3])}{start}{body}{end}{''.join(around[3:])}</body></html>", "\n".join(blocks)))
    return spark.createDataFrame(rows, "html string, text string")

#: Words in hosts of unwanted sites, and in those of others.
BAD = "casino poker jackpot bets betting pills pharmacy viagra spam spammy ads adserver track tracker cheap free-win lottery".split()
GOOD = (
    "blog news wiki library museum garden travel science history school music recipes weather city review forum notes "
    "theatre health earth northern writing teaching thinking thread wheel white bathing reading gathering birth month other"
).split()


def labelled_urls(spark: SparkSession) -> DataFrame:
    """Invented URLs, half of them with words of unwanted sites in the host (label 1)."""
    rows = []
    for label, words in ((1, BAD), (0, GOOD)):
        for i, word in enumerate(words):
            other = words[(i + 5) % len(words)]
            for k, lang in enumerate(("en", "de", "fr", "es")):
                top = ("com", "org", "net")[(i + k) % 3]
                rows.append((f"https://{('www.', '', 'm.', 'blog.')[k]}{word}-{other}.example.{top}/{lang}/{37 * i + k}", label))
                rows.append((f"http://{word}.example.{top}/{lang}/{53 * i + k}.html", label))
    return spark.createDataFrame(rows, "url string, label int")
