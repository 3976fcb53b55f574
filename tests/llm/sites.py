"""Synthetic HTML test pages built from random templates, with their ground-truth main text."""

import random

from tests.llm.corpora import random_sentence, random_words

MARKUP_STYLES = ("semantic", "named", "meaningless", "bare")

_SEMANTIC_TAGS = dict(
    navbar="nav",
    siteheader="header",
    sitefooter="footer",
    sidebar="aside",
    post="article",
)


class SiteGenerator:
    """Generates pages whose containers use semantic tags, descriptive classes, opaque classes, or no classes."""

    def __init__(self, style: str, seed: int):
        self._style = style
        self._draw = random.Random(seed)
        self._seed = seed

    def _box(self, role: str, *children: str) -> str:
        tag = _SEMANTIC_TAGS.get(role, "div") if self._style == "semantic" else "div"
        css_class = (
            f"c{random.Random(f'{self._seed} {role}').getrandbits(20)}"
            if self._style == "meaningless"
            else role
        )
        attribute = "" if self._style == "bare" else f' class="{css_class}"'
        return f"<{tag}{attribute}>{''.join(children)}</{tag}>"

    def _maybe(self, fragment: str) -> str:
        return fragment if self._draw.random() < 0.5 else ""

    def _label(self, n_words: int = 2) -> str:
        return " ".join(random_words(self._draw, n_words)).title()

    def _text(self, max_words: int = 50) -> str:
        return random_sentence(self._draw, self._draw.randint(8, max_words))

    def _link(self) -> str:
        return f'<a href="/{self._draw.getrandbits(8)}">{self._label()}</a>'

    def _links(self) -> str:
        return (
            "<ul>"
            + "".join(
                f"<li>{self._link()}</li>" for _ in range(self._draw.randint(3, 9))
            )
            + "</ul>"
        )

    def _comments(self) -> str:
        n_comments = self._draw.randint(1, 9)
        bodies = (
            self._box("author", self._label()) + f"<p>{self._text(90)}</p>"
            for _ in range(n_comments)
        )
        return self._box(
            "commentlist",
            f"<h3>{self._label()}</h3>",
            *(self._box("comment", body) for body in bodies),
        )

    def _sidebar(self) -> str:
        teasers = (
            self._box("teaser", f"<h4>{self._link()}</h4><p>{self._text()}</p>")
            for _ in range(3)
        )
        about = f"<h3>{self._label()}</h3><p>{self._text()}</p>"
        return self._box(
            "sidebar", self._maybe(about), self._links(), self._maybe("".join(teasers))
        )

    def _section(self) -> tuple[str, list[str]]:
        texts = [self._text(90) for _ in range(self._draw.randint(2, 4))]
        markup = "".join(
            f'<p><a href="/cited">{text[:7]}</a>{text[7:]}</p>' for text in texts
        )
        if self._draw.random() < 0.4:
            heading = self._label()
            items = [self._label(3) for _ in range(3)]
            quote = self._text()
            markup += f"<h2>{heading}</h2><ul><li>{'<li>'.join(items)}</ul><blockquote>{quote}</blockquote>"
            texts += [heading, *items, quote]
        return markup, texts

    def page(self) -> tuple[str, list[str]]:
        """Return the HTML of a random page and the text blocks of its article."""
        site_name = self._label()
        headline = self._label(6)
        sections, texts = zip(
            *(self._section() for _ in range(self._draw.randint(1, 3)))
        )
        advert = self._maybe(
            self._box("advertbox", self._text(20), self._maybe(self._link()))
        )
        flat = advert.join(sections)
        sectioned = advert.join(self._box("part", markup) for markup in sections)
        body = self._draw.choice([flat, sectioned, self._box("text", flat)])
        header = self._draw.choice(
            [f"<h1>{headline}</h1>", self._box("post-header", f"<h1>{headline}</h1>")]
        )
        comments_inside, comments_below = self._draw.sample(
            [self._maybe(self._comments()), ""], 2
        )
        columns = [
            self._box("post", header, body, comments_inside) + comments_below,
            self._maybe(self._sidebar()),
        ]
        self._draw.shuffle(columns)
        parts = [
            self._maybe(
                self._box(
                    "cookiebar",
                    f"<p>{self._text()}</p><button>{self._label()}</button>",
                )
            ),
            self._box(
                "siteheader",
                self._maybe(f"<h1>{site_name}</h1>"),
                self._box("navbar", self._links()),
            ),
            self._draw.choice(
                [
                    "".join(columns),
                    "<table><tr><td>" + "<td>".join(columns) + "</table>",
                ]
            ),
            self._box(
                "sitefooter", f"<p>{self._text()}</p>", self._maybe(self._links())
            ),
        ]
        markup = f"<html><head><title>{headline} | {site_name}</title></head><body>{''.join(parts)}</body></html>"
        return markup, [
            headline,
            *(text for section_texts in texts for text in section_texts),
        ]
