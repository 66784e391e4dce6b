"""Small element trees of web pages, and wrappers: what the pages of one host have in common."""

from __future__ import annotations

import hashlib
import html
import re

_TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>?|<(/?)([A-Za-z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+>|[^>]*(?:>|\Z))""", re.S)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>"']+))""", re.I)
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_RAW = frozenset("script style textarea title noscript template iframe svg".split())
_INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike "
                    "strong sub sup time tt u var wbr".split())
#: Elements that an opening tag of the same group ends.
_SIBLINGS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
             "th": {"td", "th"}, "option": {"option"}}
_SCOPES = frozenset("ul ol dl table select article section main body div td th".split())
#: Elements nested deeper than this become siblings.
DEPTH = 100
#: With more different texts than this, a wrapper of several pages forgets those that can't be on all of them.
TEXTS = 24


class Node:
    """An element: its tag, the words of its class, id and role, and its texts and elements in order."""

    __slots__ = ("tag", "names", "inside")

    def __init__(self, tag: str, names: str = ""):
        self.tag, self.names, self.inside = tag, names, []

    @property
    def label(self) -> str:
        return f"{self.tag} {self.names}"


def parse(page: str) -> Node:
    """Element tree of a page; never fails, whatever is missing, crossed or cut off."""
    root = Node("page")
    path, at = [root], 0
    while found := _TAG.search(page, at):
        if found.start() > at:
            path[-1].inside.append(page[at:found.start()])
        at = found.end()
        closing, tag, rest = found.groups()
        if tag is None:
            continue
        tag = tag.lower()
        if closing:
            for depth in range(len(path) - 1, 0, -1):
                if path[depth].tag == tag:
                    del path[depth:]
                    break
                if tag in _INLINE and path[depth].tag not in _INLINE:
                    break
            continue
        if tag not in _INLINE and tag not in _VOID:
            _end_before(path, tag)
        names = " ".join(re.sub(r"\d+", "0", " ".join("".join(n) for n in _NAMES.findall(rest))).lower().split()) if "=" in rest else ""
        node = Node(tag, names)
        path[-1].inside.append(node)
        if tag in _RAW:
            end = re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(page, at)
            at = end.end() if end else len(page)
        elif tag not in _VOID and not rest.endswith("/>") and len(path) < DEPTH:
            path.append(node)
    if at < len(page):
        path[-1].inside.append(page[at:])
    return root


def _end_before(path: list[Node], tag: str) -> None:
    """Close an open paragraph, and list items, cells or options that the new element follows."""
    ended = _SIBLINGS.get(tag, frozenset()) | {"p"}
    for depth in range(len(path) - 1, 0, -1):
        if path[depth].tag in ended:
            del path[depth:]
            if tag not in _SIBLINGS:
                return
        elif path[min(depth, len(path) - 1)].tag in _SCOPES:
            return


def plain(text: str) -> str:
    """Text with character references decoded and white space turned into single spaces."""
    return " ".join(html.unescape(text).split())


def text_key(text: str) -> str:
    return hashlib.blake2b(plain(text).encode("utf-8", "surrogatepass"), digest_size=8).hexdigest()


def runs(node: Node) -> list[tuple[str, list[Node]]]:
    """Child elements, with neighbours of one label taken together."""
    found: list[tuple[str, list[Node]]] = []
    for child in node.inside:
        if isinstance(child, Node):
            if found and found[-1][0] == child.label:
                found[-1][1].append(child)
            else:
                found.append((child.label, [child]))
    return found


# A wrapper is a tree of plain values, so that it can be stored as JSON:
# {"label": str, "pages": int, "texts": {key: pages} or None if they vary, "inside": [wrapper, ...]}

def wrapper_of(label: str, nodes: list[Node]) -> dict:
    """Wrapper of one page's part: a run of elements with one label."""
    texts = {text_key(t): 1 for n in nodes for t in n.inside if isinstance(t, str) and t.strip()}
    inside: list[dict] = []
    for node in nodes:
        inside = align([wrapper_of(*run) for run in runs(node)], inside, same_page=True)
    return {"label": label, "pages": 1, "texts": texts, "inside": inside}


def merged(one: dict, other: dict, same_page: bool = False) -> dict:
    """What two wrappers with one label have in common, and where they vary."""
    texts = None
    if one["texts"] is not None and other["texts"] is not None:
        texts = dict(one["texts"])
        for key, pages in other["texts"].items():
            texts[key] = max(texts.get(key, 0), pages) if same_page else texts.get(key, 0) + pages
        if len(texts) > TEXTS and not same_page:
            # Texts on half of the pages or more may still be constant; rarer ones can't be.
            pages = one["pages"] + other["pages"]
            texts = {k: n for k, n in texts.items() if 2 * n >= pages} or None
    return {"label": one["label"], "pages": one["pages"] if same_page else one["pages"] + other["pages"],
            "texts": texts, "inside": align(one["inside"], other["inside"], same_page)}


def matching(one: dict, other: dict) -> int:
    """Simple tree matching: the number of nodes that two trees can pair up, order and parents kept."""
    if one["label"] != other["label"]:
        return 0
    ours, theirs = one["inside"], other["inside"]
    start, end = _alike(ours, theirs)
    alike = [*zip(ours[:start], theirs[:start]), *zip(ours[len(ours) - end:], theirs[len(theirs) - end:])]
    middle = _table(ours[start:len(ours) - end], theirs[start:len(theirs) - end])
    return 1 + middle[-1][-1] + sum(matching(a, b) for a, b in alike)


def _alike(ours: list[dict], theirs: list[dict]) -> tuple[int, int]:
    """How many children have equal labels at the beginning, and at the end of the rest.

    These are paired at once, so long lists and tables of unequal length need no
    comparison of every row with every other.
    """
    most, start, end = min(len(ours), len(theirs)), 0, 0
    while start < most and ours[start]["label"] == theirs[start]["label"]:
        start += 1
    while end < most - start and ours[-1 - end]["label"] == theirs[-1 - end]["label"]:
        end += 1
    return start, end


def _table(ours: list[dict], theirs: list[dict]) -> list[list[int]]:
    best = [[0] * (len(theirs) + 1) for _ in range(len(ours) + 1)]
    for i, a in enumerate(ours):
        for j, b in enumerate(theirs):
            best[i + 1][j + 1] = max(best[i][j + 1], best[i + 1][j], best[i][j] + matching(a, b))
    return best


def pairs(ours: list[dict], theirs: list[dict]) -> list[tuple[int, int]]:
    """Positions of the children that simple tree matching pairs up."""
    start, end = _alike(ours, theirs)
    i, j = len(ours) - end, len(theirs) - end
    found = [(i + k, j + k) for k in range(end - 1, -1, -1)]
    best = _table(ours[start:i], theirs[start:j]) if start < min(i, j) else None
    while best and i > start and j > start:
        row, column = i - start, j - start
        if best[row][column] == best[row - 1][column]:
            i -= 1
        elif best[row][column] == best[row][column - 1]:
            j -= 1
        else:
            i, j = i - 1, j - 1
            found.append((i, j))
    return [(k, k) for k in range(start)] + found[::-1]


def align(ours: list[dict], theirs: list[dict], same_page: bool = False) -> list[dict]:
    """Merge two lists of children: matched ones become one, the others stay in order."""
    if not ours or not theirs:
        return ours or theirs
    found, i, j = [], 0, 0
    for a, b in [*pairs(ours, theirs), (len(ours), len(theirs))]:
        found += [*ours[i:a], *theirs[j:b]]
        if a < len(ours):
            found.append(merged(ours[a], theirs[b], same_page))
        i, j = a + 1, b + 1
    return found


def is_inline(tag: str) -> bool:
    return tag in _INLINE
