"""Extract ancestor, position and text features for a page's blocks.

Features do not encode the meaning of a tag or name; that is learned in training. The same word can
mean different things, such as ``has-sidebar`` on a page wrapper and ``sidebar`` on the sidebar
itself, so ancestor features are prefixed with a scope: ``lead`` if the ancestor contains the
headline, ``bulk`` if it contains the most body text, ``both``, or ``part`` if neither.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

from airmerge.llm.html_blocks import Block, Element, parse_page

STEM_LETTERS = 5

# Maximum number of name features a block inherits from its ancestors, nearest first.
MAX_INHERITED_NAMES = 24

_SCOPES = ("part", "bulk", "lead", "both")
_NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

# Layout containers, the subset that holds boilerplate, and typical targets of in-page links,
# whose ids repeat words from the text.
_CONTAINER_TAGS = frozenset(
    "article aside div footer form header main nav section".split()
)
_BOILERPLATE_TAGS = frozenset("aside footer nav".split())
_ANCHORS = frozenset("h1 h2 h3 h4 h5 h6 p section".split())


def _name_stems(element: Element) -> Iterator[str]:
    """Yield an element's name stems, marking leading stems with ``^`` and anchor ids with ``#``."""
    for attribute in ("class", "id", "role", "itemprop"):
        for name in element.attributes.get(attribute, "").split():
            stems = [part.lower()[:STEM_LETTERS] for part in _NAME_PARTS.findall(name)]
            if attribute == "id" and element.tag in _ANCHORS and len(stems) > 1:
                yield from (
                    "#",
                    "#" + "-".join(stems[:2]),
                    *(f"#{stem}" for stem in stems),
                )
            else:
                yield from (*stems, *(f"^{stem}" for stem in stems[:1]))


class _Page:
    """A page's element tree, with its headline and its most text-dense container."""

    def __init__(self, elements: list[Element], blocks: list[Block]):
        self.elements, self.blocks = elements, blocks
        self.tags = [frozenset()]
        for element in elements[1:]:
            self.tags.append(self.tags[element.parent] | {element.tag})
        self.homes = self._homes()
        self.headline = self._headline()
        self.lead = (
            self._path(blocks[self.headline].element) if self.headline >= 0 else set()
        )
        self.densest = self._densest()
        self.bulk = self._path(self.densest)

    def _path(self, index: int) -> set[int]:
        path = {index}
        while index:
            path.add(index := self.elements[index].parent)
        return path

    def _homes(self) -> list[int]:
        """Return each block's nearest ancestor that has multiple blocks or is a semantic container."""
        block_counts = Counter(block.element for block in self.blocks)
        containers = [0]
        for index in range(len(self.elements) - 1, 0, -1):
            block_counts[self.elements[index].parent] += block_counts[index]
        for index, element in enumerate(self.elements[1:], 1):
            is_container = (
                block_counts[index] > 1
                or element.tag in _CONTAINER_TAGS
                and element.tag != "div"
            )
            containers.append(index if is_container else containers[element.parent])
        return [containers[block.element] for block in self.blocks]

    def _headline(self) -> int:
        """Return the best h1/h2 block's index (or -1), ranked by location, then following text length."""
        scores, candidate = {}, None
        for index, (element_index, text, link_chars) in enumerate(self.blocks):
            tag = self.elements[element_index].tag
            ancestor_tags = self.tags[element_index]
            if tag in ("h1", "h2") and not ancestor_tags & _BOILERPLATE_TAGS:
                location_score = 2 * ("article" in ancestor_tags) + (
                    "main" in ancestor_tags
                )
                is_site_title = "header" in ancestor_tags and not location_score
                rank = (
                    location_score + 4 * (tag == "h1" and not is_site_title),
                    not link_chars,
                )
                if tag == "h1" or candidate is None or rank > scores[candidate][0]:
                    scores[candidate := index] = [rank, 0]
            if candidate is not None:
                scores[candidate][1] += len(text) - link_chars
        return max(scores, key=scores.get, default=-1)

    def _densest(self) -> int:
        scores = Counter()
        for index, (block, container) in enumerate(zip(self.blocks, self.homes)):
            # Down-weight text far from the headline, such as user comments.
            distance = index - self.headline if index > self.headline else 20
            weight = 1 if self.headline < 0 else 1 / (2 + distance) ** 2
            if index != self.headline and not self.tags[container] & _BOILERPLATE_TAGS:
                scores[container] += weight * min(len(block.text) - block.linked, 200)
        return max(+scores, key=scores.get, default=0)

    def _inherited(self) -> list[tuple[frozenset, tuple, str]]:
        """Return each element's inherited tags and names, and its relation to the densest container."""
        inherited = [(frozenset(), (), "away" if self.densest else "direct")]
        for index, element in enumerate(self.elements[1:], 1):
            tags, names, route = inherited[element.parent]
            scope = _SCOPES[2 * (index in self.lead) + (index in self.bulk)]
            own_names = (
                [f"{scope}.{name}" for name in _name_stems(element)]
                if element.attributes
                else []
            )
            if index == self.densest:
                route = "direct"
            elif element == self.elements[self.densest] and (
                own_names or element.tag == "section"
            ):
                route = "twin"
            elif (
                route in ("direct", "section", "twin")
                and element.tag in _CONTAINER_TAGS
            ):
                route = "named" if element.tag == "div" and own_names else element.tag
            inherited.append(
                (
                    tags | {f"{scope}:{element.tag}"},
                    (*own_names, *names)[:MAX_INHERITED_NAMES],
                    route,
                )
            )
        return inherited

    def features(self) -> Iterator[list[str]]:
        """Yield each block's features in document order."""
        inherited = self._inherited()
        content_ancestors = self.lead | self.bulk
        content_tags = {self.elements[index].tag for index in content_ancestors} & {
            "article",
            "main",
        }
        densest_blocks = [
            index
            for index, container in enumerate(self.homes)
            if container == self.densest
        ] or [0]
        container_feature = (
            "alone" if set(self.homes) == {self.densest} else "among others"
        )
        for index, (element_index, text, link_chars) in enumerate(self.blocks):
            tag, (tags, names, route) = (
                self.elements[element_index].tag,
                inherited[element_index],
            )
            headline_side = ("before", "at", "after")[
                (index >= self.headline) + (index > self.headline)
            ]
            position = (
                "early"
                if index < densest_blocks[0]
                else "late" if index > densest_blocks[-1] else "amid"
            )
            link_density = (
                "most"
                if 2 * link_chars > len(text)
                else "some" if link_chars else "none"
            )
            yield sorted(
                {
                    container_feature,
                    f"tag:{tag}",
                    f"headline:{headline_side if self.headline >= 0 else 'none'}:{position}",
                    f"route:{route}",
                    f"route:{route}:{position}",
                    f"route:{route}:{tag}",
                    f"links:{link_density}:{route == 'direct'}",
                    f"length:{min(len(text).bit_length(), 10) // 2}",
                    "sentence" if text[-1] in ".!?" else "fragment",
                    "copyright" if "©" in text else "text",
                    *(
                        f"outside:{content_tag}:{headline_side}"
                        for content_tag in content_tags - self.tags[element_index]
                    ),
                    *tags,
                    *names,
                }
            )


def extract_block_features(html: str) -> tuple[list[str], list[list[str]]]:
    """Return the text and features of each leaf block in document order."""
    elements, blocks = parse_page(html)
    return [block.text for block in blocks], list(_Page(elements, blocks).features())
