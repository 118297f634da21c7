"""An ordered set with O(log n) insertion and lower-bound removal, used for best-fit packing."""

from typing import Any, NamedTuple


class _Node(NamedTuple):
    left: "_Node | None"
    key: Any
    right: "_Node | None"
    height: int


class BalancedTree:
    """An AVL tree of unique keys."""

    def __init__(self) -> None:
        self._root: _Node | None = None

    @property
    def height(self) -> int:
        return _height(self._root)

    def add(self, key: Any) -> None:
        self._root = _insert(self._root, key)

    def pop_at_least(self, bound: Any) -> Any:
        """Remove and return the smallest key >= ``bound``, or return None if there is none."""
        node, found = self._root, None
        while node:
            node, found = (
                (node.right, found) if node.key < bound else (node.left, node.key)
            )
        if found is not None:
            self._root = _delete(self._root, found)
        return found


def _insert(node: _Node | None, key: Any) -> _Node:
    if node is None:
        return _join(None, key, None)
    if key < node.key:
        return _balance(_insert(node.left, key), node.key, node.right)
    return _balance(node.left, node.key, _insert(node.right, key))


def _delete(node: _Node, key: Any) -> _Node | None:
    if key < node.key:
        return _balance(_delete(node.left, key), node.key, node.right)
    if key > node.key:
        return _balance(node.left, node.key, _delete(node.right, key))
    if node.right is None:
        return node.left
    successor = node.right
    while successor.left:
        successor = successor.left
    return _balance(node.left, successor.key, _delete(node.right, successor.key))


def _balance(left: _Node | None, key: Any, right: _Node | None) -> _Node:
    """Join two subtrees whose heights differ by at most two, rotating to rebalance if needed."""
    balance_factor = _height(left) - _height(right)
    if balance_factor > 1:
        outer, pivot, inner, _ = left
        if _height(outer) >= _height(inner):
            return _join(outer, pivot, _join(inner, key, right))
        return _join(
            _join(outer, pivot, inner.left), inner.key, _join(inner.right, key, right)
        )
    if balance_factor < -1:
        inner, pivot, outer, _ = right
        if _height(outer) >= _height(inner):
            return _join(_join(left, key, inner), pivot, outer)
        return _join(
            _join(left, key, inner.left), inner.key, _join(inner.right, pivot, outer)
        )
    return _join(left, key, right)


def _join(left: _Node | None, key: Any, right: _Node | None) -> _Node:
    return _Node(left, key, right, 1 + max(_height(left), _height(right)))


def _height(node: _Node | None) -> int:
    return node.height if node else 0
