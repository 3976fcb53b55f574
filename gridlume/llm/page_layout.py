"""Analyse a page's DOM tree to separate the article from the boilerplate around and inside it."""

from collections import Counter, defaultdict
from collections.abc import Callable, Iterable
from itertools import accumulate, compress

from gridlume.llm import markup_hints as hints
from gridlume.llm.html_blocks import CONTAINER_TAGS, Element, Page
from gridlume.llm.markup_hints import HEADINGS
from gridlume.runtime import pickle_module_by_value

pickle_module_by_value(__name__)

SENTENCE_ENDS = tuple('.!?…。！？"”»')

_BOX_TAGS = CONTAINER_TAGS | {"ol", "ul"}
_RECORD_TAGS = frozenset("article div li section".split())
_ITEM_TAGS = frozenset("caption dd dt li td th".split())

_MAX_LABEL_CHARS = 60
_MAX_RECORD_BLOCKS = 8
_MAX_HEADER_BLOCKS = 4
_MAX_BOX_BLOCKS = 3


def _has_distinctive_markup(element: Element) -> bool:
    """Return whether the markup is specific enough to match siblings on, unlike a bare ``div``."""
    return bool(element.names) or element.tag == "section"


class PageLayout:
    """Per-block region flags for a page, and the index of its ``headline`` block, if any.

    ``in_frame`` (boilerplate) and ``in_article`` come from the markup. ``in_body`` and ``in_inset`` are inferred from
    the tree structure, so they also work on pages without semantic tags or class names.
    """

    def __init__(self, page: Page):
        self._blocks = page.blocks
        self._elements = page.elements
        self._spans = page.spans()
        self._tags = [page.elements[block.element].tag for block in page.blocks]
        self._is_link = [
            2 * block.link_chars > len(block.text) for block in page.blocks
        ]
        elements = {
            idx: element
            for idx, element in enumerate(page.elements)
            if element.tag != "body"
        }
        landmarks = {
            idx
            for idx, element in elements.items()
            if element.tag in hints.ARTICLE_TAGS
        }
        articles = landmarks | {
            idx
            for idx, element in elements.items()
            if hints.has_article_name(element.names)
        }
        self._in_article_tag = self._covered(
            idx for idx in landmarks if elements[idx].tag == "article"
        )
        boilerplate = set(filter(self._is_frame, elements))

        title = self._title(
            page.title, self._covered(boilerplate), self._covered(landmarks)
        )
        self.in_frame = self._covered(
            boilerplate - self._wrappers(boilerplate, landmarks, title)
        )
        self._frame_announced(title)
        self._is_prose = [self._reads_as_prose(idx) for idx in range(len(page.blocks))]
        self._n_prose = self._summed(self._is_prose)

        records = self._records(title)
        asides = (
            set()
            if title is None or self._may_name_site(title, page.title)
            else self._asides(title, articles)
        )
        block_flags = zip(
            page.blocks, self.in_frame, self._covered(asides), self._covered(records)
        )
        weights = [
            (
                0
                if is_boilerplate or is_aside
                else (len(block.text) - block.link_chars) / (10 if is_record else 1)
            )
            for block, is_boilerplate, is_aside, is_record in block_flags
        ]
        self._weight = self._summed(weights)
        densest = self._densest(weights, articles, title)
        ancestors = self._with_ancestors(densest)
        article = max(
            articles & ancestors,
            key=lambda i: (page.elements[i].tag == "article", i),
            default=None,
        )
        self.has_article = article is not None
        self.in_article = self._covered([article] if self.has_article else [])

        excluded = (records | asides) - ancestors
        in_record = self._covered(excluded)
        body = {densest, *self._continuations(densest, in_record, title)}
        self.in_body = self._covered(body)
        self.in_inset = self._covered(excluded | self._insets(body, in_record))
        self.headline = (
            title if title is not None and self._heads(title, densest) else None
        )
        if self.headline is not None:
            self._begin_body_at(self.headline, weights)

    def _covered(self, element_indices: Iterable[int]) -> list[bool]:
        """Return a mask of the blocks contained in any of the given elements."""
        deltas = [0] * (len(self._blocks) + 1)
        for idx in element_indices:
            deltas[self._spans[idx].start] += 1
            deltas[self._spans[idx].stop] -= 1
        return [depth > 0 for depth in accumulate(deltas[:-1])]

    def _summed(self, block_values: Iterable[float]) -> Callable[[int], float]:
        """Return a function that maps an element index to the sum of ``block_values`` over its blocks."""
        prefix_sums = list(accumulate(block_values, initial=0))
        return (
            lambda idx: prefix_sums[self._spans[idx].stop]
            - prefix_sums[self._spans[idx].start]
        )

    def _with_ancestors(self, element_idx: int) -> set[int]:
        ancestors = {element_idx}
        while element_idx:
            ancestors.add(element_idx := self._elements[element_idx].parent)
        return ancestors

    def _holder(self, element_idx: int, n_blocks: int) -> int:
        """Return the nearest ancestor-or-self with more than ``n_blocks`` blocks, falling back to the root."""
        while element_idx and len(self._spans[element_idx]) <= n_blocks:
            element_idx = self._elements[element_idx].parent
        return element_idx

    def _is_terse(self, block_idx: int) -> bool:
        text = self._blocks[block_idx].text
        return len(text) <= _MAX_LABEL_CHARS and not text.endswith(SENTENCE_ENDS)

    def _is_label(self, block_idx: int) -> bool:
        """Return whether a block is a link or short standalone text, such as a name or date."""
        tag = self._tags[block_idx]
        return self._is_link[block_idx] or (
            self._is_terse(block_idx) and tag not in HEADINGS and tag not in _ITEM_TAGS
        )

    def _reads_as_prose(self, block_idx: int) -> bool:
        is_excluded = (
            self.in_frame[block_idx]
            or self._is_link[block_idx]
            or self._tags[block_idx] in HEADINGS
        )
        return not (is_excluded or self._is_terse(block_idx))

    def _is_frame(self, element_idx: int) -> bool:
        """Return whether the markup indicates boilerplate, ignoring subheadings and ids that are heading slugs."""
        (tag, _, _, names, _), span = (
            self._elements[element_idx],
            self._spans[element_idx],
        )
        if not span or not (
            tag in hints.BOILERPLATE_TAGS or hints.has_boilerplate_name(names)
        ):
            return False
        if self._tags[span[0]] not in HEADINGS:
            return True
        if (
            len(span) == 1
            and self._in_article_tag[span[0]]
            and "header" in (tag, *hints.split_name_words(names))
        ):
            return False
        slug = hints.split_name_words(self._blocks[span[0]].text)
        others = (
            name
            for name in names.split()
            if name[0] != "#" or len(slug) < 2 or hints.split_name_words(name) != slug
        )
        return tag in hints.BOILERPLATE_TAGS or hints.has_boilerplate_name(
            " ".join(others)
        )

    def _captioned(self, caption: int) -> range:
        """Return the blocks a caption covers: a heading's section, the small container it starts, or just itself."""
        tag = self._tags[caption]
        span = self._spans[self._holder(self._blocks[caption].element, 1)]
        if tag not in HEADINGS:
            return (
                span
                if span.start == caption and len(span) <= _MAX_BOX_BLOCKS
                else range(caption, caption + 1)
            )
        boundaries = (
            i
            for i in range(caption + 1, span.stop)
            if self._tags[i] in HEADINGS and self._tags[i] <= tag
        )
        return range(caption, next(boundaries, span.stop))

    def _frame_announced(self, title: int | None) -> None:
        """Mark the blocks under a caption such as "Advertisement" or "3 comments" as boilerplate."""
        for idx, block in enumerate(self._blocks):
            if (
                not self.in_frame[idx]
                and self._is_terse(idx)
                and hints.is_boilerplate_caption(block.text)
            ):
                span = self._captioned(idx)
                if title is None or title not in span:
                    self.in_frame[span.start : span.stop] = [True] * len(span)

    def _title(
        self, page_title: str, in_boilerplate: list[bool], in_landmark: list[bool]
    ) -> int | None:
        """Return the index of the most likely headline block: an ``h1``, or a heading found in the page title."""
        ranks = {}
        for idx, (block, tag) in enumerate(zip(self._blocks, self._tags)):
            match_length = (
                len(block.text) if tag in HEADINGS and block.text in page_title else 0
            )
            if tag == "h1" or 3 * match_length > len(page_title):
                ranks[idx] = (
                    not self._is_link[idx],
                    match_length,
                    in_landmark[idx] or not in_boilerplate[idx],
                )
        landmark_candidates = [idx for idx in ranks if in_landmark[idx]]
        return max(landmark_candidates or ranks, key=ranks.get, default=None)

    def _wrappers(
        self, boilerplate: set[int], landmarks: set[int], title: int | None
    ) -> set[int]:
        """Find content wrappers misclassified as boilerplate, such as ``class="sidebar-left"`` or a page-wide form."""
        n_chars = self._summed(len(block.text) for block in self._blocks)
        n_in_landmark = self._summed(self._covered(landmarks - boilerplate))
        wrappers = set()
        for idx in boilerplate:
            tag = self._elements[idx].tag
            has_title = title is not None and title in self._spans[idx]
            is_large = (tag in CONTAINER_TAGS or "-" in tag) and 2 * n_chars(
                idx
            ) > n_chars(0)
            has_all_landmarks = 0 < n_in_landmark(idx) and n_in_landmark(
                idx
            ) == n_in_landmark(0)
            if (has_title and idx in landmarks) or (
                is_large and (tag == "form" or has_title or has_all_landmarks)
            ):
                wrappers.add(idx)
        return wrappers

    def _records(self, title: int | None) -> set[int]:
        """Find small, similar siblings that start with a label or end with a link, such as comments and teasers."""
        sibling_groups = defaultdict(list)
        for idx, (element, span) in enumerate(zip(self._elements, self._spans)):
            if (
                element.tag in _RECORD_TAGS
                and 1 < len(span) <= _MAX_RECORD_BLOCKS
                and title not in span
            ):
                if self._is_label(span[0]) or self._is_link[span[-1]]:
                    first_name = element.names.partition(" ")[0]
                    sibling_groups[
                        element.parent,
                        first_name,
                        self._tags[span[0]],
                        self._tags[span[1]],
                    ].append(idx)
        return {
            idx
            for siblings in sibling_groups.values()
            if len(siblings) > 1
            for idx in siblings
        }

    def _may_name_site(self, title: int, page_title: str) -> bool:
        """Return whether the title block may be the site name.

        A site name has at most one prose block (a tagline) in its container. It makes up less than half of the page
        title or, if it does not appear there, is the first block of the page.
        """
        text, element, _ = self._blocks[title]
        if self._n_prose(self._holder(element, 1)) > 1:
            return False
        return 2 * len(text) < len(page_title) if text in page_title else title == 0

    def _asides(self, title: int, articles: set[int]) -> set[int]:
        """Find containers that cannot be the article, regardless of length, because the title has its own body text."""
        title_container = self._holder(self._blocks[title].element, 1)
        ancestors = self._with_ancestors(title_container)
        siblings = {
            i
            for i, element in enumerate(self._elements)
            if element.parent in ancestors and i not in ancestors
        }
        article_nodes = {
            idx for idx in articles if self._elements[idx].tag == "article"
        }
        flags = zip(
            self._tags,
            self.in_frame,
            self._is_link,
            self._covered(article_nodes - ancestors),
        )
        n_paragraphs = self._summed(
            i > title and tag == "p" and not any(skip)
            for i, (tag, *skip) in enumerate(flags)
        )
        if (
            article := max(article_nodes & ancestors, default=None)
        ) is not None and n_paragraphs(article):
            return article_nodes - ancestors | {
                idx for idx in siblings if self._elements[idx].parent < article
            }
        if not n_paragraphs(title_container):
            return set()
        # Containers among paragraphs, directly under an article element, or matching the title's may be article text.
        parents = {
            title_container,
            *self._paragraph_parents(),
            *(i for i in articles if self._elements[i].tag != "main"),
        }
        containers = {
            idx
            for idx in siblings
            if (element := self._elements[idx]).tag in _BOX_TAGS
            and element.parent not in parents
            if not (
                element == self._elements[title_container]
                and _has_distinctive_markup(element)
            )
        }
        # If the title has only a byline, the next container may be the body regardless of its structure.
        body_start = (
            None
            if self._n_prose(title_container)
            else self._spans[title_container].stop
        )
        return containers - self._running_text(
            containers, articles - ancestors, body_start
        )

    def _paragraph_parents(self) -> list[int | None]:
        """Return the parent element of each prose paragraph, and ``None`` for every other block."""
        flags = zip(self._blocks, self._tags, self._is_prose)
        return [
            self._elements[block.element].parent if prose and tag == "p" else None
            for block, tag, prose in flags
        ]

    def _running_text(
        self, containers: set[int], articles: set[int], body_start: int | None
    ) -> set[int]:
        """Return the ``containers`` that have article markup, form a series of sections, or hold sibling paragraphs."""
        parents = self._paragraph_parents()
        n_siblings = Counter(parents)
        n_sibling_paragraphs = self._summed(
            parent is not None and n_siblings[parent] > 1 for parent in parents
        )
        n_in_article = self._summed(self._covered(articles))
        element_counts = Counter(self._elements[idx] for idx in containers)
        text_containers = set()
        for idx in filter(self._n_prose, containers):
            element = self._elements[idx]
            start = self._spans[idx].start
            is_section = element_counts[element] > 1 and _has_distinctive_markup(
                element
            )
            if self._tags[start] in HEADINGS:
                is_continuation = (
                    is_section or n_sibling_paragraphs(idx) > _MAX_BOX_BLOCKS
                )
            else:
                is_continuation = start == body_start or n_sibling_paragraphs(idx)
            if is_continuation or n_in_article(idx):
                text_containers.add(idx)
        return text_containers

    def _densest(
        self, weights: list[float], articles: set[int], title: int | None
    ) -> int:
        """Return the element whose near descendants weigh most, boosting article markup and text after the title."""
        scores = [0.0] * len(self._elements)
        container_weights = defaultdict(float)
        for block, tag, weight in zip(self._blocks, self._tags, weights):
            scores[block.element] += weight * (tag in CONTAINER_TAGS)
            container_weights[
                self._holder(self._elements[block.element].parent, 1)
            ] += weight
        for container, weight in container_weights.items():
            scores[container] += 0.8 * weight
            scores[self._holder(container, len(self._spans[container]))] += 0.2 * weight
        for idx in articles:
            scores[idx] *= 3
        if title is not None and True in self._is_prose[title:]:
            lead_container = self._holder(
                self._blocks[self._is_prose.index(True, title)].element, 1
            )
            scores[lead_container] *= 9 if self._n_prose(lead_container) > 1 else 3
        return max(range(len(scores)), key=scores.__getitem__)

    def _continuations(
        self, densest: int, in_record: list[bool], title: int | None
    ) -> list[int]:
        """Find siblings that continue ``densest``: same markup, same title, or the full text after a summary."""
        best = self._elements[densest]
        best_span = self._spans[densest]
        under_title = title == self._spans[best.parent].start and title not in best_span
        n_noise = self._summed(
            is_record or self._is_label(idx) for idx, is_record in enumerate(in_record)
        )
        continuations = []
        for idx, (element, span) in enumerate(zip(self._elements, self._spans)):
            if (
                idx
                and element.parent == best.parent
                and self._n_prose(idx) > 2 * n_noise(idx)
            ):
                same_markup = (element.tag, element.names) == (best.tag, best.names)
                is_section = same_markup and _has_distinctive_markup(best)
                continues_prose = self._n_prose(idx) > 1 and self._is_prose[span[0]]
                outweighs = span.start >= best_span.stop and self._weight(
                    idx
                ) > self._weight(densest)
                if is_section or (
                    continues_prose and (same_markup or outweighs or under_title)
                ):
                    continuations.append(idx)
        return continuations

    def _insets(self, body: set[int], in_record: list[bool]) -> set[int]:
        """Find containers of links, bare text or records, such as ads, in a body made up mostly of paragraphs."""
        flags = list(zip(self._blocks, self._tags, in_record))
        n_noise = self._summed(
            bool(is_record or block.link_chars or tag == "div")
            for block, tag, is_record in flags
        )
        n_paragraphs = self._summed(
            tag == "p" and not is_record for _, tag, is_record in flags
        )
        n_prose_paragraphs = self._summed(
            tag == "p" and prose for tag, prose in zip(self._tags, self._is_prose)
        )
        containers = [
            i
            for i, el in enumerate(self._elements)
            if el.parent in body and el.tag in ("div", "section")
        ]
        # Some sites wrap every paragraph in the same markup; an inline link does not make such a wrapper an inset.
        wrappers = {
            idx
            for idx in containers
            if n_prose_paragraphs(idx) == len(self._spans[idx]) == 1
        }
        wrapper_markup = {self._elements[idx] for idx in wrappers if not n_noise(idx)}
        insets = {
            idx
            for idx in containers
            if n_noise(idx) and n_paragraphs(idx) < 2
            if not (idx in wrappers and self._elements[idx] in wrapper_markup)
        }
        in_paragraphs = (
            tag == "p" and not in_inset
            for tag, in_inset in zip(self._tags, self._covered(insets))
        )
        n_chars = self._summed(
            len(block.text) * included
            for block, included in zip(self._blocks, in_paragraphs)
        )
        return (
            insets
            if sum(map(self._weight, insets)) < sum(map(n_chars, body))
            else set()
        )

    def _heads(self, title: int, densest: int) -> bool:
        """Return whether the title belongs to the body, unlike a site name above a menu."""
        span = self._spans[densest]
        if title in span or self.in_article[title]:
            return True
        is_near = (
            not self.in_frame[title]
            or self.in_body.index(True) - title <= _MAX_HEADER_BLOCKS
        )
        return title < span.start and is_near and not self._is_link[title]

    def _begin_body_at(self, headline: int, weights: list[float]) -> None:
        """Extend the body back to a preceding headline, or trim a low-weight prefix before a headline inside it."""
        start = self.in_body.index(True)
        if headline < start:
            self.in_body[headline:start] = [True] * (start - headline)
        elif sum(weights[start:headline]) < sum(weights[headline:]):
            self.in_body[start:headline] = [False] * (headline - start)
