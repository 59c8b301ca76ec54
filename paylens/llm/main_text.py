"""The main text of web pages, by a linear-chain conditional random field over their text blocks.

A page is cut into blocks at block-level tags. Each block has features of its ancestor tags with their
class, id and role words, and of its text: length, link density, end of sentence, typical phrases. The
model scores each block's features and each pair of neighbouring labels, and the Viterbi algorithm picks
the best sequence of labels. It is trained on labelled example pages that come with the library.
"""

from __future__ import annotations

import re
from functools import lru_cache
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.llm.common import read_corpus
from paylens.llm.example_pages import example_pages

#: Tags that do not end a block: text runs on through them.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img input ins kbd label mark q s samp small "
    "span strike strong sub sup time tt u var wbr".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose text a reader never sees.
UNSEEN = frozenset("head iframe noscript object script style svg template textarea title".split())
#: An open element of the first kind ends where a tag of the second kind begins.
CLOSED_BY = {
    "p": frozenset(
        "address article aside blockquote details div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main "
        "menu nav ol p pre section table ul".split()
    ),
    "li": frozenset(["li"]),
    "dt": frozenset(["dt", "dd"]),
    "dd": frozenset(["dt", "dd"]),
    "tr": frozenset(["tr"]),
    "td": frozenset(["td", "th", "tr"]),
    "th": frozenset(["td", "th", "tr"]),
    "option": frozenset(["option"]),
}
#: What may stand in a page's head; anything else ends it, as its closing tag and that of the body may be missing.
HEAD_TAGS = frozenset("base link meta noscript script style template title".split())
ATTRIBUTE_WORD = re.compile(r"[a-z]{2,}")
#: Words at the start of page furniture in the languages of the examples.
NOTICE = re.compile(
    r"©|\(c\) |copyright|cookie|all rights reserved|subscribe|sign up|log ?in|advertisement|sponsored|share (?:this|on)|"
    r"related|read more|comments?\b|reply|posted by",
    re.IGNORECASE,
)


class Block:
    """A run of text with the tags and attribute words above it."""

    __slots__ = ("text", "path", "hints", "linked")

    def __init__(self, text: str, path: tuple[str, ...], hints: frozenset[str], linked: int) -> None:
        self.text, self.path, self.hints, self.linked = text, path, hints, linked


class BlockParser(HTMLParser):
    """Cuts a page into its visible text blocks, in page order."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self.open: list[tuple[str, frozenset[str]]] = []
        self.parts: list[str] = []
        self.linked = self.links = self.unseen = 0

    def end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            path = tuple(tag for tag, _ in self.open if tag not in INLINE)
            hints = frozenset().union(*(words for _, words in self.open))
            self.blocks.append(Block(text, path, hints, self.linked))
        self.parts, self.linked = [], 0

    def end_head(self) -> None:
        if self.open and self.open[-1][0] == "head":
            self.close_last()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in HEAD_TAGS:
            self.end_head()
        if tag in INLINE:
            self.links += tag == "a"
            if tag == "br":
                self.parts.append(" ")
            return
        self.end_block()
        while self.open and tag in CLOSED_BY.get(self.open[-1][0], ()):
            self.close_last()
        if tag not in VOID:
            named = " ".join(value for name, value in attrs if value and name in ("class", "id", "role")).lower()
            self.open.append((tag, frozenset(ATTRIBUTE_WORD.findall(named))))
            self.unseen += tag in UNSEEN

    def close_last(self) -> None:
        self.unseen -= self.open.pop()[0] in UNSEEN

    def handle_endtag(self, tag: str) -> None:
        if tag in INLINE:
            self.links = max(0, self.links - (tag == "a"))
            return
        if any(tag == name for name, _ in self.open):
            self.end_block()
            while self.open[-1][0] != tag:
                self.close_last()
            self.close_last()
            self.links = 0

    def handle_data(self, data: str) -> None:
        if not data.isspace():
            self.end_head()
        if not self.unseen:
            self.parts.append(data)
            if self.links:
                self.linked += len(data)


def page_blocks(html: str | None) -> list[Block]:
    """The text blocks of a page; none for NULL or empty html."""
    if not html:
        return []
    parser = BlockParser()
    parser.feed(html)
    parser.close()
    parser.end_block()
    return parser.blocks


def block_features(block: Block) -> list[str]:
    """Names of the features that hold for a block."""
    size, text = len(block.text), block.text
    features = ["any", f"length {min(6, size.bit_length())}", f"parent {block.path[-1] if block.path else ''}"]
    features += {f"tag {tag}" for tag in block.path}
    features += [f"attribute {word}" for word in block.hints]
    features.append(f"links {min(3, 4 * block.linked // size)}")
    if text[-1] in ".!?…:\"'”»":
        features.append("ends a sentence")
    if size < 300 and NOTICE.search(text[:80]):
        features.append("reads like a notice")
    return features


class BlockTagger:
    """The trained field: a weight per feature and per pair of labels (0: furniture, 1: main text)."""

    def __init__(self, weights: dict[str, float], steps: np.ndarray) -> None:
        self.weights, self.steps = weights, steps.tolist()

    def main_blocks(self, blocks: list[Block]) -> list[bool]:
        """The best sequence of labels by the Viterbi algorithm; the lower label wins ties."""
        find = self.weights.get
        (stay, enter), (leave, go_on) = self.steps
        outside, inside, back = 0.0, 0.0, []
        for i, block in enumerate(blocks):
            emission = sum(find(feature, 0.0) for feature in block_features(block))
            if i:
                from_inside, kept = outside + stay < inside + leave, outside + enter < inside + go_on
                back.append((from_inside, kept))
                outside, inside = (
                    inside + leave if from_inside else outside + stay,
                    (inside + go_on if kept else outside + enter) + emission,
                )
            else:
                inside = emission
        label = inside > outside
        labels = [label]
        for choices in reversed(back):
            label = choices[label]
            labels.append(label)
        return labels[::-1] if blocks else []


def log_sum(a: float, b: float) -> float:
    return float(np.logaddexp(a, b))


def fit_tagger(pages: list[str], marker: str = "labelled", passes: int = 40, penalty: float = 1e-3) -> BlockTagger:
    """Fits the field on pages whose main blocks carry the attribute word ``marker``.

    Maximises the penalised likelihood of the label sequences by gradient steps with one rate per weight.
    """
    examples = []
    for page in pages:
        blocks = page_blocks(page)
        labels = [marker in block.hints for block in blocks]
        for block in blocks:
            block.hints -= {marker}
        examples.append(([block_features(block) for block in blocks], labels))
    names = {name: i for i, name in enumerate(sorted({f for features, _ in examples for fs in features for f in fs}))}
    examples = [([np.array([names[f] for f in fs]) for fs in features], labels) for features, labels in examples]
    weights, steps = np.zeros(len(names)), np.zeros((2, 2))
    seen, seen_steps = np.full(len(names), 1e-2), np.full((2, 2), 1e-2)
    for _ in range(passes):
        change, change_steps = -penalty * weights, -penalty * steps
        for features, labels in examples:
            emission = np.array([[0.0, weights[fs].sum()] for fs in features])
            ahead, behind = emission.copy(), np.zeros_like(emission)
            for i in range(1, len(features)):
                ahead[i] += [log_sum(*(ahead[i - 1] + steps[:, k])) for k in (0, 1)]
            for i in range(len(features) - 2, -1, -1):
                behind[i] = [log_sum(*(behind[i + 1] + emission[i + 1] + steps[k])) for k in (0, 1)]
            total = log_sum(*ahead[-1])
            for i, (fs, label) in enumerate(zip(features, labels)):
                change[fs] += label - np.exp(ahead[i, 1] + behind[i, 1] - total)
                if i:
                    pair = ahead[i - 1][:, None] + steps + (emission[i] + behind[i])[None, :]
                    change_steps -= np.exp(pair - total)
                    change_steps[int(labels[i - 1]), int(label)] += 1
        seen, seen_steps = seen + change**2, seen_steps + change_steps**2
        weights, steps = weights + 0.5 * change / np.sqrt(seen), steps + 0.5 * change_steps / np.sqrt(seen_steps)
    return BlockTagger({name: float(weights[i]) for name, i in names.items()}, steps)


@lru_cache(maxsize=1)
def default_tagger() -> BlockTagger:
    """The tagger trained on the library's example pages."""
    return fit_tagger(example_pages())


def main_text(html: str | None, tagger: BlockTagger) -> str:
    """The main blocks of a page, one per line; empty if it has none."""
    blocks = page_blocks(html)
    return "\n".join(block.text for block, main in zip(blocks, tagger.main_blocks(blocks)) if main)


def extract_main_text(pages: DataFrame, tagger: BlockTagger | None = None, html_col: str = "html") -> DataFrame:
    """Adds ``text``, the page's main text, and ``n_chars``, its number of code points.

    White space within a block becomes one space; blocks are joined by line feeds in page order. NULL and
    empty pages give the empty text. Columns of these names in the input are replaced.
    """
    shared = pages.sparkSession.sparkContext.broadcast(tagger or default_tagger())

    @F.pandas_udf("string")
    def extracted(pages_html: pd.Series) -> pd.Series:
        return pd.Series([main_text(html, shared.value) for html in pages_html], dtype=object)

    kept = [F.col(f"`{name}`") for name in pages.columns if name.lower() not in ("text", "n_chars")]
    found = pages.withColumn("main text of the page", extracted(html_col))
    text = F.col("main text of the page")
    return found.select(*kept, text.alias("text"), F.char_length(text).cast("long").alias("n_chars"))


def main_text_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article text of every page."""
    return extract_main_text(read_corpus(spark, data_dir, "pages").select("page_id", "url", "html")).drop("html")
