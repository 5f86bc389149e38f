"""Tests for the command-line interface."""

import pytest

from airside.cli import build_parser


def test_help_includes_job_descriptions():
    assert "Rank states by departures" in build_parser().format_help()
