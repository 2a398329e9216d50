"""Main text of web pages by a recurrent block labeller.

A page is read as a sequence of blocks, each with its text and its tag path. A block is described by
hashed vectors of its path (tag names, classes, ids, roles) and of its words, its length and its
share of link text. A bidirectional LSTM sees the whole sequence and tells for every block whether it
belongs to the article.

The labeller is trained on pages composed from layout parts with known labels (``layout_page``), as
pages carry no labels themselves. It takes a few seconds, and a seed makes every run equal.

Null and empty pages have no text, an empty table gives an empty result, and repeated rows get equal
texts. Elements that are never closed, cut-off pages and text outside any tag are read as browsers do: a
new paragraph ends the last one, and the end of the page closes what is open. A ``<`` whose tag never
ends is text. Pages of any length are read whole, in time that grows with their length.
"""

from __future__ import annotations

import bisect
import collections
import functools
import html
import random
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from dabba.llm.lstm import BiLSTM
from dabba.llm.words import word_hashes

PATH_SIZE, WORD_SIZE = 96, 16
BATCH_STEPS = 200_000

# Elements whose content is never shown as text.
_UNSHOWN = "script|style|noscript|template|textarea|select|svg|iframe|object|canvas"
_TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({_UNSHOWN})\b[^>]*>.*?(?:</\1\s*>|\Z)|<(/?)([a-zA-Z][\w:-]*+)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>|<[!?][^>]*>|[^<]+|<",
    re.S | re.I,
)
_UNSHOWN_TAG = re.compile(rf"<(?:{_UNSHOWN})\b", re.I)
_ATTRIBUTE = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
# Elements within a line of text; every other element starts and ends a block.
_INLINE = set("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
_VOID = set("area base br col embed hr img input link meta source track wbr".split())
# Elements that a sibling of the same kind ends.
_SELF_CLOSING = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
# Elements nested deeper than browsers allow don't add to a block's path.
MOST_NESTED = 512


class _TagEnds:
    """Tells for each ``<`` of a page whether its tag ends, after one pass from the page's end to its start."""

    def __init__(self, page: str) -> None:
        self._page, self._last = page, page.rfind(">")
        marks = [(m.start(), m[0]) for m in re.finditer("[>\"']", page)]
        self._places = [at for at, _ in marks]
        self._ends = [False] * (len(marks) + 1)  # whether a tag ends if it reaches this mark outside quotes
        quotes: dict[str, int] = {}
        for i in reversed(range(len(marks))):
            mark = marks[i][1]
            self._ends[i] = mark == ">" or (mark in quotes and self._ends[quotes[mark] + 1])
            quotes[mark] = i

    def closes(self, at: int) -> bool:
        if self._page.startswith("<!--", at):
            return True
        if at > self._last:
            return False
        if self._page[at + 1 : at + 2] in ("!", "?") or _UNSHOWN_TAG.match(self._page, at):
            return True
        return self._ends[bisect.bisect_left(self._places, at)]


def _tokens(page: str) -> Iterator[tuple[str, str | None, str | None, str | None]]:
    """The page's parts in order: the part itself and, for tags, the slash, name and attributes."""
    at, ends = 0, None
    while at < len(page):
        if ends is not None and page[at] == "<" and not ends.closes(at):
            yield "<", None, None, None
            at += 1
            continue
        token = _TOKEN.match(page, at)
        yield token[0], token[2], token[3], token[4]
        at = token.end()
        if ends is None and token[0] == "<":  # from here on, don't search the whole rest for each tag's end
            ends = _TagEnds(page)


def page_blocks(page: str) -> list[tuple[str, tuple[str, ...], float]]:
    """The page's blocks in order: text, tag path, and the share of its text inside links."""
    blocks, parts = [], []
    # Open elements, each with the path down to it, and how many there are of each name.
    stack: list[tuple[str, tuple[str, ...]]] = []
    opened = collections.Counter()
    linked = 0

    def close_block() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(parts)).split()) if parts else ""
        if text:
            blocks.append((text, stack[-1][1] if stack else (), min(1.0, linked / len(text))))
        parts.clear()
        linked = 0

    def close_element() -> str:
        name, _ = stack.pop()
        opened[name] -= 1
        return name

    for part, slash, name, attributes in _tokens(page):
        if name is None:
            if part[0] != "<" or part == "<":
                parts.append(part)
                if stack and stack[-1][0] == "a":
                    linked += len(part.strip())
            continue
        name = name.lower()
        if name == "br":
            parts.append(" ")
            continue
        if name not in _INLINE:
            close_block()
        if slash:
            if opened[name]:
                while close_element() != name:
                    pass
        elif name not in _VOID:
            if name not in _INLINE:
                while stack and stack[-1][0] in _INLINE:  # text styles don't reach into a new block
                    close_element()
            if stack and stack[-1][0] in _SELF_CLOSING.get(name, ()):
                close_element()
            path = stack[-1][1] if stack else ()
            if name not in _INLINE and len(stack) < MOST_NESTED:
                words = [name]
                for value in _ATTRIBUTE.findall(attributes):
                    words += re.findall(r"[a-z]+", value.lower())
                path += tuple(words)
            stack.append((name, path))
            opened[name] += 1
    close_block()
    return blocks


@functools.lru_cache(100_000)
def _path_vector(path: tuple[str, ...]) -> np.ndarray:
    out = np.zeros(PATH_SIZE)
    for word in path:
        h = zlib.crc32(word.encode())
        out[h % PATH_SIZE] += 1 if h >> 31 else -1
        out[(h >> 8) % PATH_SIZE] += 1 if (h >> 30) & 1 else -1
    return np.clip(out, -2, 2)


def block_vectors(blocks: list) -> np.ndarray:
    """One input vector for each block."""
    words, starts = word_hashes(pa.array([b[0] for b in blocks], pa.large_string()), lower=True)
    counts = np.diff(starts)
    cell = np.repeat(np.arange(len(blocks)), counts) * WORD_SIZE + (words % np.uint64(WORD_SIZE)).astype(np.int64)
    bags = np.bincount(cell, minlength=len(blocks) * WORD_SIZE).reshape(-1, WORD_SIZE) / np.maximum(counts, 1)[:, None]
    own = np.array([[np.log1p(n) / 4, b[2]] for n, b in zip(counts, blocks)])
    return np.concatenate([np.stack([_path_vector(b[1]) for b in blocks]), bags, own], axis=1)


def _batches(sequences: list[np.ndarray]):
    """Sequences of similar length padded together: (their numbers, x, real)."""
    order = sorted(range(len(sequences)), key=lambda i: len(sequences[i]))
    at = 0
    while at < len(order):
        upto = at + 1
        while upto < len(order) and len(sequences[order[upto]]) * (upto + 1 - at) <= BATCH_STEPS // 10 and upto - at < 256:
            upto += 1
        chosen = order[at:upto]
        steps = len(sequences[chosen[-1]])
        x = np.zeros((steps, len(chosen), sequences[chosen[0]].shape[1]))
        real = np.zeros((steps, len(chosen)), bool)
        for j, i in enumerate(chosen):
            x[: len(sequences[i]), j] = sequences[i]
            real[: len(sequences[i]), j] = True
        yield chosen, x, real
        at = upto


def layout_page(rng: random.Random) -> tuple[str, list[str]]:
    """A page put together from layout parts, and the texts of its article blocks."""
    number = iter(range(10**6))

    def words(least: int, most: int) -> str:
        made = ["".join(rng.choice("aeiou") + rng.choice("bcdfglmnprst") for _ in range(rng.randint(1, 4))) for _ in range(rng.randint(least, most))]
        return f"{' '.join(made)} {next(number)}"

    def links(kind: str, n: int) -> str:
        return f"<ul class='{kind}'>" + "".join(f"<li><a href='/'>{words(1, 3)}</a></li>" for _ in range(n)) + "</ul>"

    def around(tag: str, kind: str, inside: str) -> str:
        return f"<{tag} class='{kind}'>{inside}</{tag}>" if kind else f"<{tag}>{inside}</{tag}>"

    def extra() -> str:
        text = rng.choice([words(2, 40), f"<p>{words(2, 40)}</p>", f"<p>{words(2, 12)}</p><p>{words(2, 12)}</p>"])
        kind = rng.choice(
            "ad ads advert advertisement banner sponsored promo cookie consent notice alert newsletter subscribe popup share social related breadcrumb".split()
        )
        return around(rng.choice(["div", "section", "aside"]), kind, text)

    def form() -> str:
        return f"<form>{rng.choice(['', '<p>'])}<label>{words(1, 4)}</label><input><button>{words(1, 2)}</button></form>"

    def comments() -> str:
        return around(rng.choice(["div", "section", "ol"]), rng.choice(["comments", "comment-list", "replies", "discussion"]),
                      "".join(f"<div class='comment'><p>{words(3, 50)}</p></div>" for _ in range(rng.randint(1, 5))))

    article: list[str] = []

    def own(tag: str, least: int, most: int) -> str:
        text = words(least, most)
        article.append(text)
        opened = rng.choice(["", "", "<b>", "<em>"])
        return f"<{tag}>{opened}{text}{rng.choice(['<br>', ''])}" + (f"</{tag}>" if tag != "p" or rng.random() < 0.6 else "")

    head = f"<head><title>{words(2, 9)}</title></head>"
    before = [rng.choice([around("nav", "", links("", rng.randint(2, 8))), around("div", rng.choice(["menu", "navigation", "nav"]), links("", rng.randint(2, 8))), around("header", "", f"<p>{words(1, 8)}</p>" + links("menu", 3)), around("header", "", f"<h1>{words(1, 4)}</h1>")])]
    before += [extra() for _ in range(rng.randint(0, 2))]
    body = [own("h1", 2, 12)] if rng.random() < 0.9 else []
    for _ in range(rng.choice([1, 1, 2, 4, 8, 20])):
        body.append(own(rng.choice(["p"] * 8 + ["h2", "h3", "blockquote", "li", "pre"]), rng.choice([1, 1, 5, 20]), rng.choice([20, 80])))
        if rng.random() < 0.06:
            body.append(rng.choice([extra, form])())
    tag, kind = rng.choice([("article", ""), ("article", ""), ("article", "post"), ("main", ""), ("div", "content"), ("div", "article-body"), ("div", "entry-content"), ("div", "post"), ("section", "story")])
    after = [part() for part in (comments, form, extra) if rng.random() < 0.3]
    if rng.random() < 0.3:
        after.append(around(rng.choice(["aside", "div"]), "sidebar", f"<h3>{words(1, 3)}</h3>" + links("", 4) + f"<p>{words(3, 30)}</p>"))
    after.append(rng.choice([around("footer", "", f"&copy; {words(2, 20)}"), around("div", "footer", f"<p>{words(2, 20)}</p>")]))
    rng.shuffle(after[:-1])
    end = rng.choice(["</body></html>", ""])
    return f"<html>{head}<body>{''.join(before)}{around(tag, kind, ''.join(body))}{''.join(after)}{end}", article


@functools.cache
def trained_labeller(pages: int = 600, epochs: int = 14, seed: int = 1) -> BiLSTM:
    """The labeller, trained on ``pages`` composed pages."""
    rng = random.Random(seed)
    sequences, labels = [], []
    for _ in range(pages):
        page, article = layout_page(rng)
        blocks = page_blocks(page)
        sequences.append(block_vectors(blocks))
        labels.append(np.array([b[0] in article for b in blocks]))
    batches = []
    for chosen, x, real in _batches(sequences):
        for part in range(0, len(chosen), 32):
            rows = slice(part, part + 32)
            wanted = np.zeros(real[:, rows].shape, bool)
            for j, i in enumerate(chosen[rows]):
                wanted[: len(labels[i]), j] = labels[i]
            batches.append((x[:, rows], real[:, rows], wanted))
    rng.shuffle(batches)
    model = BiLSTM(sequences[0].shape[1], seed=seed)
    model.fit(batches, epochs)
    return model


def article_blocks(model: BiLSTM, pages: list[list]) -> list[list[str]]:
    """The texts that ``model`` labels as article, for each page's blocks."""
    full = [i for i, blocks in enumerate(pages) if blocks]
    if not full:
        return [[] for _ in pages]
    every = block_vectors([b for i in full for b in pages[i]])
    vectors = np.split(every, np.cumsum([len(pages[i]) for i in full])[:-1])
    out: list[list[str]] = [[] for _ in pages]
    for chosen, x, real in _batches(vectors):
        odds = model.log_odds(x, real)
        for j, i in enumerate(chosen):
            blocks = pages[full[i]]
            out[full[i]] = [b[0] for b, odd in zip(blocks, odds[:, j]) if odd > 0]
    return out


def main_text(model: BiLSTM):
    """A function from a column of pages to their article texts, blocks joined by an empty line."""

    def extract(pages: pa.Array) -> pa.Array:
        texts = []
        for at in range(0, len(pages), 256):
            blocks = [page_blocks(p.as_py() or "") for p in pages[at : at + 256]]
            texts += ["\n\n".join(found) for found in article_blocks(model, blocks)]
        return pa.array(texts, pa.string())

    return F.arrow_udf(extract, "string")
