"""Synthetic labelled training pages, generated by placing corpus sentences in random layouts.

Crawled pages are unlabelled, and those with clear landmarks do not generalise to the rest.
Synthetic pages have known main text and vary the cues that identify it: semantic tags, descriptive
class names, or neither. Boilerplate often uses the same sentences as the article, which forces the
labeller to learn from structure and context as well as words.
"""

import re
from collections.abc import Sequence
from html import escape
from random import Random

from reelmart.llm.html_blocks import CUE_WORDS, ParsedPage, read_page

# A private-use character that marks main text until the page has been parsed into blocks.
_MAIN_TEXT_MARKER = "\ue000"
_SOLE_ELEMENT = re.compile(r"<(div|section)((?:(?!</\1>).)*)</\1>")

# Semantic HTML tags and typical phrases for each kind of page region.
_SEMANTIC_TAGS = {
    "content": ("article", "article", "main"),
    "header": ("header",),
    "navigation": ("nav",),
    "sidebar": ("aside",),
    "footer": ("footer",),
}
_STOCK_PHRASES = {
    "header": "Skip to content|Sign in|The latest news and stories",
    "navigation": "Home|News|About us|Contact|Blog|Archive|Next page|Startseite|Accueil|Inicio",
    "sidebar": "Related articles|Most read|Popular posts|You may also like|About the author",
    "footer": "© 2024 All rights reserved.|Privacy policy|Terms of use|Impressum|Aviso legal",
    "notice": "We use cookies to improve your experience. By using this site you accept them.|"
    "Accept all|Please enable JavaScript to continue.|Diese Website verwendet Cookies.",
    "advert": "Advertisement|Sponsored|Buy now and save 20%!|Anzeige|Publicité|Publicidad",
    "form": "Subscribe to our newsletter|Your email address|Search|Submit|Leave a comment",
    "sharing": "Share|Share this article|Print|Email|Follow us|Tags:",
    "comments": "Comments|3 comments|Reader comments|Reply|Kommentare|Commentaires|Comentarios",
}


class LayoutGenerator:
    """Seeded generator of synthetic pages built from `sentences`."""

    def __init__(self, sentences: Sequence[str], seed: int = 0):
        self._sentences = [
            escape(text.replace(_MAIN_TEXT_MARKER, "") or "-") for text in sentences
        ]
        self._sentences += _STOCK_PHRASES["footer"].split("|")
        self._random = Random(seed)
        self._dialects: Sequence[str] = ()
        self._busyness = 1.0

    def html(self) -> str:
        """Generate the next page's HTML, with its main text marked."""
        rng = self._random
        self._dialects = rng.choice(
            [
                ["tags"],
                ["names"],
                ["tags", "names"],
                ["bare"],
                ["bare", "tags", "names"],
            ]
        )
        self._busyness = rng.choices([0, 0.3, 1], [1, 2, 12])[0]
        headline = self._label(3, 9)
        body = self._body(headline)
        if self._chance(0.08):
            start_tag = rng.choice(
                ["form", "div class='has-sidebar'", "div class='menu-closed'"]
            )
            body = f"<{start_tag}>{body}</{start_tag.split()[0]}>"
        title = _MAIN_TEXT_MARKER + headline if self._chance(0.7) else self._label()
        return f"<html><head><title>{title}</title></head><body>{body}{self._some(0.2, 'notice')}"

    def example(self) -> tuple[ParsedPage, list[bool]]:
        """Return the next page parsed into blocks, with a main-text label for each block."""
        page = read_page(self.html())
        clean_texts = [text.replace(_MAIN_TEXT_MARKER, "") for text in page.texts]
        return page._replace(texts=clean_texts), [
            _MAIN_TEXT_MARKER in text for text in page.texts
        ]

    def _body(self, headline: str) -> str:
        article = (
            self._article(headline)
            if "bare" in self._dialects or self._chance(0.96)
            else ""
        )
        before = self._some(0.15, "navigation", "advert")
        after = self._some(0.2, "sidebar", "advert", "comments", "comments", "form")
        main_column = self._wrapped(before + article + after)
        columns = [self._some(0.3, "sidebar"), main_column, self._some(0.6, "sidebar")]
        top = self._some(0.6, "header", "navigation") + self._some(
            0.3, "notice", "advert"
        )
        bottom = self._some(0.15, "comments", "advert", "form") + self._some(
            0.85, "footer"
        )
        body = top + self._wrapped("".join(columns)) + bottom
        if self._chance(0.25):
            rows = ("".join(map(self._cell, row)) for row in ([top], columns, [bottom]))
            body = f"<table><tr>{'</tr><tr>'.join(rows)}</tr></table>"
        return self._wrapped(self._some(0.2, "notice") + body)

    def _article(self, headline: str) -> str:
        rng = self._random
        template = rng.choice(["<p>{}</p>"] * 5 + ["<div>{}</div>", "{}<br><br>"])
        inset_prob = rng.choice([0, 0.3])
        boilerplate_prob = rng.choice([0, 0, 0.2])
        parts = []
        for _ in range(rng.choice([1, 2, 3, 5, 8, 12, 20])):
            text = self._prose(6) if self._chance(0.9) else self._label()
            inset = self._inset() if self._chance(inset_prob) else ""
            kind = rng.choice(["advert", "advert", "sidebar", "notice", "form"])
            parts.append(
                template.format(_MAIN_TEXT_MARKER + text)
                + inset
                + self._some(boilerplate_prob, kind)
            )
        if self._chance(0.15):
            tag = rng.choice(["section", "div"])
            parts = [
                f"<{tag}>{''.join(parts[i : i + 3])}</{tag}>"
                for i in range(0, len(parts), 3)
            ]
        body = "".join(parts) + self._some(
            0.12, "sharing", "form", "comments", "footer"
        )
        level, link = rng.choice([1, 1, 1, 1, 2]), "<a href='#'>" * self._chance(0.08)
        heading = f"<h{level}>{link}{_MAIN_TEXT_MARKER}{headline}</h{level}>"
        heading *= self._chance(0.5 + 0.4 * self._busyness)
        if self._chance(0.25):
            heading = self._region("header", heading) if self._chance(0.6) else heading
            body = self._wrapped(body)
        inner_html = heading + self._some(0.1, "sharing") + body
        omit_wrapper = self._chance(0.5 - 0.45 * self._busyness)
        return inner_html if omit_wrapper else self._region("content", inner_html)

    def _inset(self) -> str:
        """Generate non-paragraph main text, such as a subheading, list, quote or table."""
        rng = self._random
        phrases = [
            _MAIN_TEXT_MARKER + self._label(1, 8) for _ in range(rng.randint(2, 4))
        ]
        link = "<a href='#'>" * ("bare" not in self._dialects and self._chance(0.25))
        tag = rng.choice(
            "h2 h2 h3 h4 h5 ul ul ol dl blockquote pre table figure".split()
        )
        html_by_tag = {
            "ul": "".join(f"<li>{link}{text}</li>" for text in phrases),
            "ol": "".join(f"<li>{_MAIN_TEXT_MARKER}{self._prose(2)}" for _ in phrases),
            "dl": f"<dt>{phrases[0]}<dd>{_MAIN_TEXT_MARKER}{self._prose(2)}",
            "figure": f"<img src='#'><figcaption>{phrases[0]}</figcaption>",
            "blockquote": rng.choice(["", "<p>"]) + _MAIN_TEXT_MARKER + self._prose(3),
            "table": "".join(
                f"<tr><{rng.choice(['th', 'td'])}>{text}<td>{text}" for text in phrases
            ),
        }
        return f"<{tag}>{html_by_tag.get(tag, phrases[0])}</{tag}>"

    def _clutter(self, kind: str) -> str:
        """Generate a boilerplate region.

        If the markup has no cues, the last builder listed always runs so the region is identifiable.
        """
        dialect = self._random.choice(self._dialects)
        *optional_builders, build_cue = {
            "header": [self._heading, self._text, self._links],
            "navigation": [self._links],
            "sidebar": [self._heading, self._text, self._text, self._links],
            "footer": [self._links, self._text, self._text],
            "notice": [self._text, self._button],
            "advert": [self._text, self._text, self._links],
            "form": [self._heading, self._text, self._button],
            "sharing": [self._links],
            "comments": [self._heading, self._paragraphs, self._posts],
        }[kind]
        parts = [build(kind) for build in optional_builders if self._chance(0.6)]
        if dialect == "bare" or not parts or self._chance(0.5):
            parts.insert(self._random.choice([1, len(parts)]), build_cue(kind))
        return self._region(kind, "".join(parts), dialect)

    def _phrase(self, kind: str) -> str:
        phrases = _STOCK_PHRASES[kind].split("|")
        return self._random.choice(phrases) if self._chance(0.5) else self._label()

    def _heading(self, kind: str) -> str:
        level = self._random.choice([1, 2, 3] if kind == "header" else [2, 3, 3, 4])
        return f"<h{level}>{self._phrase(kind)}</h{level}>"

    def _text(self, kind: str) -> str:
        template = self._random.choice(
            ["<p>{}</p>", "<p>{}</p>", "{} ", "<div>{}</div>"]
        )
        return template.format(
            self._prose(4) if self._chance(0.65) else self._phrase(kind)
        )

    def _paragraphs(self, _kind: str) -> str:
        return "".join(
            f"<p>{self._prose(6)}</p>" for _ in range(self._random.randint(1, 6))
        )

    def _links(self, kind: str) -> str:
        use_long_text = kind in ("sidebar", "advert") and self._chance(0.5)
        count = self._random.randint(1, 6)
        texts = (
            self._label(4, 10) if use_long_text else self._phrase(kind)
            for _ in range(count)
        )
        anchors = [f"<a href='#'>{text}</a>" for text in texts]
        list_html = f"<ul><li>{'<li>'.join(anchors)}</ul>"
        return self._random.choice(
            [list_html, list_html, " | ".join(anchors), "<br>".join(anchors)]
        )

    def _button(self, kind: str) -> str:
        field = f"<label>{self._phrase(kind)}<input></label>" * self._chance(0.4)
        return f"{field}<button>{self._phrase(kind)}</button>"

    def _posts(self, _kind: str) -> str:
        rng = self._random
        tag = rng.choice(["div", "div", "li", "article"])
        author_template = rng.choice(
            ["", "<b>{}</b> ", "<div><a>{}</a> says:</div>", "<h4>{}</h4>"]
        )
        body_template = rng.choice(
            ["<p>{}</p>", "<p>{}</p>", "<div class='text'>{}</div>", "{}"]
        )
        return "".join(
            f"<{tag}>{author_template.format(self._label(1, 2))}{body_template.format(self._prose(5))}</{tag}>"
            for _ in range(rng.randint(1, 6))
        )

    def _region(self, kind: str, inner_html: str, dialect: str | None = None) -> str:
        """Wrap `inner_html` in an element that signals `kind` by tag, class name or neither."""
        rng = self._random
        dialect = dialect or self._random.choice(self._dialects)
        tag = rng.choice(["div", "div", "div", "section"])
        class_name = ""
        if kind == "form" and dialect != "names":
            tag = "form"
        elif dialect == "tags" and kind in _SEMANTIC_TAGS:
            tag = rng.choice(_SEMANTIC_TAGS[kind])
        elif dialect != "bare":
            class_name = CUE_WORDS[kind].split()[0] + rng.choice(
                ["", "", "", "-content", "-banner"]
            )
            if kind == "content":
                class_name = rng.choices(["content", "content with-comments"], [9, 1])[
                    0
                ]
            tag = "p" if "<" not in inner_html and self._chance(0.3) else tag
        return f"<{tag} class='{class_name}'>{inner_html}</{tag}>"

    def _cell(self, inner_html: str) -> str:
        """Wrap `inner_html` in a table cell, which may replace a single enclosing element."""
        if (match := _SOLE_ELEMENT.fullmatch(inner_html)) and self._chance(0.7):
            return f"<td{match[2]}</td>"
        return f"<td>{inner_html}</td>"

    def _wrapped(self, inner_html: str) -> str:
        if self._chance(0.5):
            return inner_html
        start_tag = self._random.choice(["div", "div", "div class='content'", "main"])
        start_tag = "div" if self._dialects == ["bare"] else start_tag
        return f"<{start_tag}>{inner_html}</{start_tag.split()[0]}>"

    def _some(self, probability: float, *kinds: str) -> str:
        return "".join(
            self._clutter(kind) for kind in kinds if self._chance(probability)
        )

    def _prose(self, max_sentences: int) -> str:
        sentences = self._random.choices(
            self._sentences, k=self._random.randint(1, max_sentences)
        )
        if self._chance(0.15):
            sentences.insert(1, f"<a href='#'>{self._label(1, 6)}</a>")
        return " ".join(sentences)

    def _label(self, min_words: int = 1, max_words: int = 3) -> str:
        words = self._random.choice(self._sentences).split()
        return " ".join(words[: self._random.randint(min_words, max_words)])

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability
