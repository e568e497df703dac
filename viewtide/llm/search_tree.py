"""A balanced search tree for ceiling lookups: finding the smallest key at or above a given key."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Any


@dataclass(slots=True)
class _Node:
    key: int
    value: Any
    left: _Node | None = None
    right: _Node | None = None
    height: int = 1


class AVLTree:
    """An AVL tree that allows duplicate keys. Insertion and removal take O(log n) time."""

    def __init__(self) -> None:
        self._root: _Node | None = None

    @property
    def height(self) -> int:
        return _height(self._root)

    def add(self, key: int, value: Any) -> None:
        self._root = _insert(self._root, _Node(key, value))

    def take_ceiling(self, key: int) -> Any:
        """Remove and return the oldest value with the smallest key >= ``key``, or None if there is no such key."""
        self._root, removed = _pop_ceiling(self._root, key)
        return removed and removed.value

    def values(self) -> list:
        """Return all values in key order."""
        return _inorder_values(self._root)


def _inorder_values(node: _Node | None) -> list:
    return (
        [*_inorder_values(node.left), node.value, *_inorder_values(node.right)]
        if node
        else []
    )


def _insert(node: _Node | None, new_node: _Node) -> _Node:
    if node is None:
        return new_node
    if new_node.key < node.key:
        return _rebalance(node, _insert(node.left, new_node), node.right)
    return _rebalance(node, node.left, _insert(node.right, new_node))


def _pop_ceiling(node: _Node | None, key: int) -> tuple[_Node | None, _Node | None]:
    """Remove the ceiling node for ``key``, if any, and return the new subtree root and the removed node."""
    if node is None:
        return None, None
    if node.key < key:
        right, removed = _pop_ceiling(node.right, key)
        return _rebalance(node, node.left, right), removed
    left, removed = _pop_ceiling(node.left, key)
    if removed:
        return _rebalance(node, left, node.right), removed
    right, successor = _pop_ceiling(node.right, key)
    return (_rebalance(successor, left, right) if successor else left), node


def _height(node: _Node | None) -> int:
    return node.height if node else 0


def _joined(node: _Node, left: _Node | None, right: _Node | None) -> _Node:
    node.left, node.right, node.height = (
        left,
        right,
        1 + max(_height(left), _height(right)),
    )
    return node


def _rebalance(node: _Node, left: _Node | None, right: _Node | None) -> _Node:
    """Attach both subtrees to ``node``, rotate if their heights differ by two, and return the new root."""
    if _height(left) > _height(right) + 1:
        outer, inner = left.left, left.right
        if _height(outer) >= _height(inner):
            return _joined(left, outer, _joined(node, inner, right))
        return _joined(
            inner, _joined(left, outer, inner.left), _joined(node, inner.right, right)
        )
    if _height(right) > _height(left) + 1:
        inner, outer = right.left, right.right
        if _height(outer) >= _height(inner):
            return _joined(right, _joined(node, left, inner), outer)
        return _joined(
            inner, _joined(node, left, inner.left), _joined(right, inner.right, outer)
        )
    return _joined(node, left, right)
