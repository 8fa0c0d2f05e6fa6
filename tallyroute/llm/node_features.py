"""Language-independent DOM node features for the main text classifier."""

import numpy as np

from tallyroute.llm.dom import HINT_BITS, TAG_BITS, Nodes

BOILERPLATE_BITS = (
    TAG_BITS["furniture"] | HINT_BITS["furniture"] | HINT_BITS["comments"]
)
_TEXT_BLOCK_BITS = sum(
    TAG_BITS[name] for name in ("paragraph", "headline", "heading", "quote")
)


def compute_node_features(nodes: Nodes) -> np.ndarray:
    """Return one feature row per node: subtree densities, position, sibling statistics, and tag and attribute flags."""
    num_nodes = len(nodes.texts)
    parents = nodes.parents
    node_ids = np.arange(num_nodes)
    roots = np.flatnonzero(nodes.depths == 0)[nodes.pages]
    own_chars = np.fromiter(map(len, nodes.texts), float, num_nodes)
    is_text = own_chars > 0
    is_child = nodes.depths > 0
    chars = nodes.gather(own_chars)
    link_chars = nodes.gather(nodes.link_chars)
    prose_chars = chars - link_chars
    text_counts = nodes.gather(is_text.astype(int))
    subtree_size = nodes.gather(np.ones(num_nodes, int))
    link_density = _safe_ratio(link_chars, chars)
    page_share = _safe_ratio(prose_chars, prose_chars[roots])
    char_offsets = np.cumsum(own_chars) - own_chars

    # Text nodes use the features of their enclosing block, and blocks use their container as context.
    blocks = np.where(is_text, parents, node_ids)
    containers = parents[blocks]
    child_counts = np.bincount(parents, is_child, num_nodes)
    max_child_chars = np.zeros(num_nodes)
    np.maximum.at(max_child_chars, parents[is_child], prose_chars[is_child])
    prev_sibling, next_sibling = _find_adjacent_siblings(parents, is_child)
    # Comment and teaser lists repeat the same subtree structure across siblings.
    signature = np.where(
        text_counts > 1,
        (nodes.marks * 1024 + subtree_size) * 1024 + text_counts,
        -1 - node_ids,
    )
    matching_siblings = sum(
        ((signature[sibling] == signature) & (sibling != node_ids)).astype(int)
        for sibling in (prev_sibling, next_sibling)
    )

    # A wrapper containing the headline and most of the page is not boilerplate, regardless of its tag or attributes.
    has_headline = nodes.gather(nodes.marks, np.bitwise_or) & TAG_BITS["headline"] > 0
    is_wrapper = has_headline & (page_share > 0.5)
    flags = np.where(
        is_wrapper, nodes.marks & ~(BOILERPLATE_BITS | TAG_BITS["form"]), nodes.marks
    )
    inherited_flags = nodes.inherit(flags, np.bitwise_or)
    own_content_chars = (own_chars - nodes.link_chars) * (
        inherited_flags & BOILERPLATE_BITS == 0
    )
    content_chars = nodes.gather(own_content_chars)

    # Two anchors per page: the element directly containing the most non-boilerplate text, and the likeliest headline.
    text_containers = np.where(
        flags[blocks] & _TEXT_BLOCK_BITS | (child_counts[blocks] == 1),
        containers,
        blocks,
    )
    direct_content_chars = np.bincount(text_containers, own_content_chars, num_nodes)
    title_rank = 2.0 * (flags & TAG_BITS["headline"] > 0) + (
        flags & TAG_BITS["heading"] > 0
    )
    title_score = (content_chars > 0) * (
        title_rank + (title_rank > 1) * _safe_ratio(content_chars, content_chars + 50)
    )
    anchor_features = []
    for anchor in (
        _argmax_per_page(nodes, direct_content_chars),
        _argmax_per_page(nodes, title_score),
    ):
        contains_anchor = (node_ids <= anchor) & (anchor < node_ids + subtree_size)
        common_ancestor = nodes.inherit(
            np.where(contains_anchor, node_ids, 0), np.maximum
        )
        branch_depth = nodes.inherit((child_counts > 1).astype(int), np.add)
        anchor_features += [
            contains_anchor,
            branch_depth[anchor] - branch_depth[common_ancestor],
            branch_depth - branch_depth[common_ancestor],
            page_share[common_ancestor],
            link_density[common_ancestor],
            _safe_ratio(char_offsets - char_offsets[anchor], chars[roots]),
        ]

    columns = [
        is_text,
        nodes.depths,
        text_counts,
        _safe_ratio(chars, subtree_size),
        _safe_ratio(content_chars, chars),
        _safe_ratio(content_chars, content_chars[roots]),
        _safe_ratio(direct_content_chars[text_containers], content_chars[roots]),
        np.fromiter(
            (text.endswith((".", "!", "?", "。")) for text in nodes.texts),
            bool,
            num_nodes,
        ),
        nodes.gather(
            np.fromiter(("©" in text for text in nodes.texts), int, num_nodes)
        ),
        _safe_ratio(char_offsets - char_offsets[roots], chars[roots]),
        _safe_ratio(
            char_offsets[roots] + chars[roots] - char_offsets - chars, chars[roots]
        ),
        *(
            values[scope]
            for values in (chars, link_density, page_share)
            for scope in (node_ids, containers)
        ),
        link_density[parents[containers]],
        child_counts[containers],
        _safe_ratio(prose_chars[blocks], max_child_chars[containers]),
        _safe_ratio(chars[containers], child_counts[containers]),
        *(
            values[sibling[blocks]]
            for values in (chars, link_density)
            for sibling in (prev_sibling, next_sibling)
        ),
        nodes.inherit(matching_siblings, np.maximum),
        *anchor_features,
        *(
            flags[blocks] & bit > 0
            for bit in (*TAG_BITS.values(), HINT_BITS["content"])
        ),
        *(
            inherited_flags & bit > 0
            for bit in (*TAG_BITS.values(), *HINT_BITS.values(), BOILERPLATE_BITS)
        ),
        *(
            nodes.gather(flags, np.bitwise_or)[roots] & TAG_BITS[name] > 0
            for name in ("article", "main", "headline")
        ),
    ]
    return np.stack(columns, axis=1, dtype=np.float32)


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)


def _find_adjacent_siblings(
    parents: np.ndarray, is_child: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's previous and next sibling indices, defaulting to the node's own index."""
    prev_sibling = np.arange(len(parents))
    next_sibling = np.arange(len(parents))
    order = np.flatnonzero(is_child)[np.argsort(parents[is_child], kind="stable")]
    same_parent = parents[order[1:]] == parents[order[:-1]]
    prev_sibling[order[1:][same_parent]], next_sibling[order[:-1][same_parent]] = (
        order[:-1][same_parent],
        order[1:][same_parent],
    )
    return prev_sibling, next_sibling


def _argmax_per_page(nodes: Nodes, scores: np.ndarray) -> np.ndarray:
    """For each node, return the index of the highest-scoring node on its page. Ties go to the first node."""
    return np.lexsort((-scores, nodes.pages))[np.flatnonzero(nodes.depths == 0)][
        nodes.pages
    ]
