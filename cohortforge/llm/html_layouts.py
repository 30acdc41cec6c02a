"""Synthetic page layouts built from real passages, to train the block labeller on templates missing from its sample."""

from __future__ import annotations

import html
import random
from collections.abc import Sequence

from cohortforge.llm.html_blocks import ROLE_KEYWORDS

# Private-use character that prefixes each main-text block in a synthetic page. Must be stripped before training.
MAIN_TEXT_MARKER = "\ue000"

# The semantic HTML tag and typical text for each boilerplate role.
_BOILERPLATE_TEMPLATES = {
    "menu": ("nav", "Home News About Contact Archive Next Previous"),
    "header": ("header", "Welcome to our site Sign in Search"),
    "footer": (
        "footer",
        "© Copyright All rights reserved. Privacy policy · Terms of use",
    ),
    "sidebar": ("aside", "Related articles Most read Share this Follow us"),
    "notice": (
        "dialog",
        "This site uses cookies. By continuing you accept our policy.",
    ),
    "advert": ("aside", "Advertisement Sponsored Buy now and save"),
    "form": ("form", "Subscribe to our newsletter Your email address Send"),
    "comments": ("", "Comments Reply wrote: says: Thanks Leave a reply"),
}


class SyntheticLayoutGenerator:
    """Generates pages whose main text and boilerplate share passages, so the labeller must use markup and context."""

    def __init__(self, passages: Sequence[str], seed: int):
        self._passages = passages
        self._random = random.Random(seed)

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability

    def _text(self, max_words: int, role_text: str = "") -> str:
        words = (
            role_text
            if role_text and self._chance(0.3)
            else self._random.choice(self._passages)
        ).split()
        return html.escape(" ".join(words[-self._random.randint(1, max_words) :]))

    def _wrapped(self, inner: str, role: str, tag: str, no_hints: bool) -> str:
        if no_hints:
            return f"<div>{inner}</div>"
        class_attr = f' class="{self._random.choice(ROLE_KEYWORDS[role].split())}"'
        if tag and self._chance(0.55):
            return f"<{tag}{class_attr if self._chance(0.3) else ''}>{inner}</{tag}>"
        return f"<div{class_attr}>{inner}</div>"

    def _furniture(self, role: str, no_hints: bool = False) -> str:
        tag, role_text = _BOILERPLATE_TEMPLATES[role]
        choice = self._random.choice
        randint = self._random.randint
        if role == "comments":
            author = choice(
                ["<b>{}</b>", '<a href="/">{}</a>', "<h4>{}</h4>", ""]
            ).format(self._text(2))
            layouts = [
                f"<div>{author}<p>|</p></div>",
                "<article><p>|</p></article>",
                '<div class="text">|</div>',
            ]
            layout = (
                layouts[0] if no_hints else choice([*layouts, "<p>|</p>", "<li>|</li>"])
            )
            inner = "".join(
                self._text(80).join(layout.rsplit("|", 1)) for _ in range(randint(1, 8))
            )
            return self._wrapped(
                f"<h3>{self._text(2, role_text)}</h3>" * randint(0, 1) + inner,
                role,
                tag,
                no_hints,
            )
        if role == "menu" or role in ("sidebar", "footer") and self._chance(0.4):
            layout = choice(
                [
                    '<li><a href="/">{}</a></li>',
                    '<a href="/">{}</a> ',
                    '<p><a href="/">{}</a></p>',
                ]
            )
            inner = "".join(
                layout.format(self._text(choice([1, 2, 8]), role_text))
                for _ in range(randint(2, 7))
            )
        else:
            layouts = [
                "{}",
                "<p>{}</p>",
                "<h3>{}</h3>",
                "<li>{}</li>",
                *["<h1>{}</h1>"] * (role == "header"),
            ]
            layouts += (
                []
                if no_hints
                else ["<article>{}</article>", '<p class="text">{}</p>', "<td>{}</td>"]
            )
            max_words = choice([5, 20, 40 if no_hints else 120])
            inner = " ".join(
                choice(layouts).format(self._text(max_words, role_text))
                for _ in range(choice([1, 1, 2, 3]))
            )
        return self._wrapped(inner, role, tag, no_hints)

    def _main_block(self, no_hints: bool) -> str:
        def main_text(max_words: int) -> str:
            return MAIN_TEXT_MARKER + self._text(max_words)

        builders = [
            lambda: f"<h2>{main_text(8)}</h2>",
            lambda: f"<p>{main_text(2)}</p>",
            lambda: f"<ul><li>{main_text(15)}</li><li>{main_text(4)}</li></ul>",
            lambda: f"<table><tr><td>{main_text(3)}</td><td>{main_text(9)}</td></tr></table>",
            lambda: f"<blockquote>{main_text(40)}</blockquote>",
            lambda: f"<div>{main_text(120)}</div>",
            lambda: f"<section><h2>{main_text(6)}</h2><p>{main_text(120)}</p></section>",
            lambda: f'<p>{main_text(30)} <a href="/">{self._text(4 if no_hints else 20)}</a></p>',
        ]
        return (
            self._random.choice(builders)()
            if self._chance(0.35)
            else f"<p>{main_text(2000)}</p>"
        )

    def _article(self, no_hints: bool) -> str:
        parts = []
        if self._chance(0.8):
            headline = f"<h1>{MAIN_TEXT_MARKER}{self._text(12)}</h1>"
            parts.append(
                f"<header>{headline}<p>{self._text(5)}</p></header>"
                if self._chance(0.2)
                else headline
            )
        for _ in range(self._random.choice([1, 1, 2, 3, 5, 8, 13, 30])):
            parts.append(self._main_block(no_hints))
            if self._chance(0.1):
                parts.append(
                    self._furniture(
                        self._random.choice(
                            ["advert", "sidebar", "form", "notice", "menu"]
                        )
                    )
                )
        parts += [
            self._furniture(role)
            for role in ("footer", "comments")
            if self._chance(0.15)
        ]
        return self._wrapped(
            "".join(parts),
            "content",
            self._random.choice(["article", "article", "main"]),
            no_hints,
        )

    def page(self) -> str:
        """Generate a random page. Some pages have no article, and some omit role hints (semantic tags and classes)."""
        no_hints = self._chance(0.35)

        def sample(*roles: str) -> str:
            sections = [
                self._furniture(role, no_hints or self._chance(0.15))
                for role in roles
                if self._chance(0.5)
            ]
            return "".join(self._random.sample(sections, len(sections)))

        content = (self._article(no_hints) if self._chance(0.93) else "") + sample(
            "comments", "form"
        )
        if not no_hints and self._chance(0.3):
            content = f"<main>{content}</main>"
        return f"<body>{sample('notice', 'header', 'menu', 'advert')}{content}{sample('sidebar', 'advert')}{sample('footer')}"
