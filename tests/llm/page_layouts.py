"""Generate random synthetic web pages from common layouts, along with their expected main text."""

import random
from collections.abc import Callable
from typing import NamedTuple

from tests.llm.corpora import generate_words

NAMING_STYLES = ("semantic", "telling", "meaningless", "none")
# Maps each page section to its semantic HTML tag and descriptive CSS class.
PAGE_SECTIONS = {
    "header": ("header", "masthead"),
    "menu": ("nav", "menu"),
    "notice": ("div", "cookie-notice"),
    "advert": ("div", "advert"),
    "columns": ("main", "layout"),
    "article": ("article", "story"),
    "head": ("header", "story-header"),
    "body": ("div", "story-text"),
    "chapter": ("section", "chapter"),
    "sidebar": ("aside", "sidebar"),
    "teaser": ("div", "teaser"),
    "comments": ("section", "comments"),
    "comment": ("div", "comment"),
    "footer": ("footer", "footer"),
}


class SyntheticPage(NamedTuple):
    html: str
    blocks: list[str]
    traits: dict[str, bool]


class PageGenerator:
    def __init__(self, seed: int, naming_style: str):
        self.chance = random.Random(seed)
        self.naming = naming_style
        self.classes = {
            section: "x" + generate_words((seed, section), 1)[0].replace("é", "")
            for section in PAGE_SECTIONS
        }
        self.blocks, self.traits = [], {}

    def page(self) -> SyntheticPage:
        headline = self.words(6)
        logo = f"<h1>{self.link(2)}</h1>" if self.has("large logo") else self.link(2)
        header = self.part(
            "header", logo + self.part("menu", self.links(6))
        ) + self.sometimes("notice", self.notice)
        article = self.story(headline)
        comments = self.sometimes("comments", self.comments)
        nested_comments, sibling_comments = (
            (comments, "") if self.has("comments inside") else ("", comments)
        )
        columns = [
            self.part("article", article + nested_comments) + sibling_comments,
            self.sometimes("sidebar", self.sidebar),
        ]
        self.chance.shuffle(columns)
        footer = self.part("footer", f"<p>{self.sentences(1, 2)}</p>{self.links(3)}")
        body = header + self.part("columns", "".join(columns)) + footer
        return SyntheticPage(
            f"<html><title>{headline} | News</title><body>{body}</body></html>",
            self.blocks,
            self.traits,
        )

    def story(self, headline: str) -> str:
        header = self.kept("h2" if self.has("small headline") else "h1", headline)
        header += self.sometimes("lead", lambda: self.kept("p", self.sentences(1, 3)))
        if self.has("chapters"):
            chapters = [
                self.part(
                    "chapter", self.kept("h3", self.words(3)) + self.paragraphs(1, 4)
                )
                for _ in range(3)
            ]
            body = self.sometimes("advert", self.advert).join(chapters)
        else:
            body = (
                self.paragraphs(2, 4)
                + self.sometimes("advert", self.advert)
                + self.paragraphs(1, 5)
            )
        body += self.sometimes(
            "list",
            lambda: f"<ul>{''.join(self.kept('li', self.words(4)) for _ in range(3))}</ul>",
        )
        header = self.part("head", header) if self.has("wrapped head") else header
        return header + (self.part("body", body) if self.has("wrapped body") else body)

    def comments(self) -> str:
        comments = [
            f"<p>{self.sentences(1, 6)}</p>" for _ in range(self.chance.randint(2, 12))
        ]
        if self.has("comments inside") or self.has("signed comments"):
            comments = [
                self.part("comment", f"<p>{self.link(2)} 3 May</p>{comment}")
                for comment in comments
            ]
        return self.part("comments", f"<h3>{self.words(2)}</h3>{''.join(comments)}")

    def sidebar(self) -> str:
        teasers = (
            f"<h4>{self.link(5)}</h4><p>{self.sentences(1, 2)}</p>" for _ in range(3)
        )
        return self.part(
            "sidebar",
            "".join(self.part("teaser", teaser) for teaser in teasers) + self.links(5),
        )

    def notice(self) -> str:
        return self.part("notice", f"<p>{self.sentences(1, 4)}</p><button>OK</button>")

    def advert(self) -> str:
        return self.part("advert", f"{self.words(5)}! {self.link(2)}")

    def paragraphs(self, min_count: int, max_count: int) -> str:
        return "".join(
            self.kept("p", self.sentences(1, 5))
            for _ in range(self.chance.randint(min_count, max_count))
        )

    def part(self, section: str, inner_html: str) -> str:
        tag, descriptive_class = PAGE_SECTIONS[section]
        tag = tag if self.naming == "semantic" else "div"
        css_class = {"meaningless": self.classes[section], "none": ""}.get(
            self.naming, descriptive_class
        )
        return f'<{tag} class="{css_class}">{inner_html}</{tag}>'

    def kept(self, tag: str, text: str) -> str:
        self.blocks.append(text)
        return f"<{tag}>{text}</{tag}>"

    def has(self, trait: str) -> bool:
        return self.traits.setdefault(trait, self.chance.random() < 0.5)

    def sometimes(self, trait: str, render: Callable[[], str]) -> str:
        return render() if self.has(trait) else ""

    def links(self, count: int) -> str:
        return f"<ul>{''.join(f'<li>{self.link(2)}</li>' for _ in range(count))}</ul>"

    def link(self, num_words: int) -> str:
        return f'<a href="/">{self.words(num_words)}</a>'

    def sentences(self, min_count: int, max_count: int) -> str:
        lengths = (
            self.chance.randint(2, 9)
            for _ in range(self.chance.randint(min_count, max_count))
        )
        return " ".join(
            f"{self.words(length)}{self.chance.choice(('', ','))} {self.words(4)}."
            for length in lengths
        )

    def words(self, num_words: int) -> str:
        return " ".join(generate_words(self.chance.random(), num_words))
