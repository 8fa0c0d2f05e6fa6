"""Generate labelled synthetic training pages from a corpus's vocabulary, using varied HTML layouts.

Crawled pages are unlabelled, and sites with good semantic markup cover only the easy cases. These layouts train
the extractor on the harder ones: nested divs with or without descriptive class names, sidebars, notices, inline
adverts, and reader comments. Every run of main text is prefixed with MAIN_TEXT_MARKER.
"""

import random
from collections.abc import Sequence
from html import escape

from tallyroute.llm.dom import HINT_GROUPS

MAIN_TEXT_MARKER = "\ue000"


class LayoutSampler:
    """Generate random pages, each with its own probability of using semantic tags and descriptive class names."""

    def __init__(self, words: Sequence[str], seed: int):
        self._words = [word.replace(MAIN_TEXT_MARKER, "") for word in words] or ["text"]
        self._random = random.Random(seed)
        self._semantic = self._named = 0.0

    def page(self) -> str:
        self._semantic, self._named = self._random.choice(
            (0, 0, 0.6, 1)
        ), self._random.choice((0, 0.7, 1, 1))
        comments = self._maybe(0.55, self._comments)
        nest_comments = self._chance(0.25)
        column = (
            self._maybe(0.25, self._menu)
            + self._maybe(0.3, self._notice)
            + self._article(comments * nest_comments)
        )
        column += (
            self._maybe(0.3, self._teasers)
            + comments * (not nest_comments)
            + self._maybe(0.2, self._form)
        )
        if self._chance(0.6):
            column = self._box(column, "main", "content")
        columns = [
            column,
            *(self._sidebar() for _ in range(self._random.choice((0, 1, 1, 2)))),
        ]
        self._random.shuffle(columns)
        content = "".join(columns)
        if self._chance(0.1):
            content = (
                "<table><tr>"
                + "".join(f"<td>{column}</td>" for column in columns)
                + "</tr></table>"
            )
        elif self._chance(0.4):
            content = self._box(content, "div", "content")
        header = (
            self._maybe(0.3, self._notice)
            + self._maybe(0.6, self._masthead)
            + self._maybe(0.7, self._menu)
        )
        body = header + self._maybe(0.3, self._notice) + content
        body += self._maybe(0.85, self._footer) + self._maybe(0.2, self._notice)
        return self._random.choice(
            ("{}", "{}", "{}", "<div>{}</div>", "<div><div>{}</div></div>")
        ).format(body)

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability

    def _maybe(self, probability: float, render) -> str:
        return render() if self._chance(probability) else ""

    def _several(self, min_count: int, max_count: int, render) -> str:
        return "".join(
            render() for _ in range(self._random.randint(min_count, max_count))
        )

    def _phrase(self, min_words: int, max_words: int) -> str:
        num_words = round(min_words * (max_words / min_words) ** self._random.random())
        return escape(" ".join(self._random.choices(self._words, k=num_words)))

    def _prose(self, min_words: int, max_words: int) -> str:
        link_clause = (
            f" {self._link(1, 4)} {self._phrase(3, 12)}" if self._chance(0.15) else ""
        )
        return (
            self._phrase(min_words, max_words) + link_clause + "." * self._chance(0.85)
        )

    def _link(self, min_words: int, max_words: int) -> str:
        return f"<a>{self._phrase(min_words, max_words)}</a>"

    def _box(self, content: str, tag: str, hint_group: str) -> str:
        tag = tag if self._chance(self._semantic) else "div"
        class_name = (
            self._random.choice(HINT_GROUPS[hint_group].split())
            if self._chance(self._named)
            else ""
        )
        return f'<{tag} class="{class_name}">{content}</{tag}>'

    def _article(self, trailing_html: str) -> str:
        level = self._random.choice((1, 1, 1, 1, 2))
        title = (
            f"<h{level}>{MAIN_TEXT_MARKER}{self._phrase(2, 14)}</h{level}>"
            * self._chance(0.92)
        )
        if self._chance(0.2):
            title = self._box(title, "header", "header")
        template = self._random.choice(
            ("<p>{}</p>",) * 7 + ("<div>{}</div>", "<div>{}</div>", "{}<br><br>")
        )
        max_words = self._random.choice((12, 40, 120, 200, 200))
        if self._chance(0.2):
            body = self._several(
                2,
                4,
                lambda: self._box(
                    self._passage(template, max_words, 5), "section", "content"
                ),
            )
        else:
            body = self._passage(
                template, max_words, self._random.choice((1, 3, 8, 20))
            )
        if self._chance(0.35):
            body = self._box(body, "div", "content")
        body += (
            self._maybe(0.2, self._menu)
            + self._maybe(0.1, self._teasers)
            + self._maybe(0.05, self._form)
            + trailing_html
        )
        if self._chance(0.12):
            return title + self._box(body, "article", "content")
        return (
            title + body
            if self._chance(0.08)
            else self._box(title + body, "article", "content")
        )

    def _passage(self, template: str, max_words: int, max_extra_blocks: int) -> str:
        def render_paragraph() -> str:
            return template.format(
                MAIN_TEXT_MARKER
                + self._prose(self._random.choice((1, 10, 10)), max_words)
            )

        def render_row() -> str:
            return f"<tr><td>{MAIN_TEXT_MARKER}{self._phrase(1, 4)}</td><td>{MAIN_TEXT_MARKER}{self._phrase(1, 8)}</td></tr>"

        block_renderers = (
            lambda: f"<h2>{MAIN_TEXT_MARKER}{self._phrase(1, 8)}</h2>{render_paragraph()}",
            lambda: f"<ul>{self._several(2, 6, lambda: f'<li>{MAIN_TEXT_MARKER}{self._prose(2, 30)}</li>')}</ul>",
            lambda: f"<blockquote>{render_paragraph()}</blockquote>",
            lambda: f"<pre>{MAIN_TEXT_MARKER}{self._phrase(3, 60)}</pre>",
            lambda: f"<table>{self._several(1, 4, render_row)}</table>",
            lambda: f'<div class="advert">{self._random.choice(("{}", "<p>{}</p>")).format(self._prose(2, 40))}</div>',
            lambda: f"<aside><p>{self._prose(4, 40)}</p></aside>",
            lambda: self._box(self._link(3, 14), "aside", "furniture"),
        )

        def render_block() -> str:
            return (
                self._random.choice(block_renderers)()
                if self._chance(0.25)
                else render_paragraph()
            )

        return render_paragraph() + self._several(0, max_extra_blocks, render_block)

    def _links(self, max_words: int) -> str:
        if self._chance(0.6):
            return f"<ul>{self._several(2, 7, lambda: f'<li>{self._link(1, max_words)}</li>')}</ul>"
        return self._several(2, 7, lambda: self._link(1, max_words) + " | ")

    def _menu(self) -> str:
        return self._box(self._links(2), "nav", "furniture")

    def _masthead(self) -> str:
        template = self._random.choice(
            (
                "<h1><a>{}</a></h1>",
                "<h1>{}</h1>",
                "<div>{}</div>",
                "<a>{}</a>",
                "<a>{}</a>",
            )
        )
        tagline = f"<p>{self._prose(3, 14)}</p>" * self._chance(0.4)
        return self._box(
            template.format(self._phrase(1, 3))
            + tagline
            + self._maybe(0.5, self._menu),
            "header",
            "header",
        )

    def _notice(self) -> str:
        template = self._random.choice(("{}", "<p>{}</p>"))
        return self._box(
            template.format(self._prose(3, 45) + self._link(1, 3) * self._chance(0.4)),
            "div",
            "furniture",
        )

    def _heading(self) -> str:
        return f"<h3>{self._phrase(1, 3)}</h3>"

    def _teasers(self) -> str:
        def render_teaser() -> str:
            return f"<div><h4>{self._link(3, 9)}</h4><p>{self._prose(6, 30)}</p></div>"

        items = (
            self._links(9) if self._chance(0.6) else self._several(2, 4, render_teaser)
        )
        return self._box(self._maybe(0.7, self._heading) + items, "aside", "furniture")

    def _form(self) -> str:
        return f"<form>{self._maybe(0.4, self._heading)}<p>{self._prose(2, 25)}</p>{self._phrase(1, 4)}</form>"

    def _sidebar(self) -> str:
        def render_about() -> str:
            return self._maybe(0.7, self._heading) + self._several(
                1, 2, lambda: f"<p>{self._prose(6, 60)}</p>"
            )

        widgets = (
            render_about,
            render_about,
            self._teasers,
            self._notice,
            self._form,
            lambda: self._links(6),
        )
        return self._box(
            self._several(1, 3, lambda: self._random.choice(widgets)()),
            "aside",
            "furniture",
        )

    def _comments(self) -> str:
        template = self._random.choice(
            (
                "<div>{0}</div><p>{1}</p>",
                "<h4><a>{0}</a></h4><div><p>{1}</p></div>",
                "<b>{0}</b><p>{1}</p><a>{0}</a>",
                "<p>{0}</p><p>{1}</p>",
                "<p><a>{0}</a> {1}</p>",
                "<p>{1}</p>",
            )
        )
        tag = self._random.choice(("div", "div", "article", "li"))
        max_words = self._random.choice((25, 60, 150))
        items = self._several(
            1,
            7,
            lambda: self._box(
                template.format(self._phrase(1, 4), self._prose(5, max_words)),
                tag,
                "comments",
            ),
        )
        return self._box(
            self._maybe(0.7, self._heading) + items + self._maybe(0.3, self._form),
            "section",
            "comments",
        )

    def _footer(self) -> str:
        line = self._random.choice(("{}", "<p>{}</p>")).format(
            "© " * self._chance(0.6) + self._prose(3, 35)
        )
        return self._box(
            self._maybe(0.4, lambda: self._links(2)) + line, "footer", "furniture"
        )
