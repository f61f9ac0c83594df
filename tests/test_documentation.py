"""Tests that every named query and CLI command is documented."""

import re
from pathlib import Path

from gavel.cli import build_parser
from gavel.plans.index import get_named_queries

REPO_ROOT = Path(__file__).parents[1]


def test_query_docs_list_every_named_query():
    documented_queries = re.findall(
        r"^\| `(\w+)`", (REPO_ROOT / "docs/queries.md").read_text(), re.MULTILINE
    )
    assert sorted(documented_queries) == sorted(get_named_queries())


def test_readme_lists_every_cli_command():
    commands = re.findall(r"^ {4}([a-z-]+)", build_parser().format_help(), re.MULTILINE)
    readme = (REPO_ROOT / "README.md").read_text(encoding="utf-8")
    assert commands and [name for name in commands if f"`{name}`" not in readme] == []
