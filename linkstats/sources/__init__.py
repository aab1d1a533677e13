"""Readers of wiki tables and dump files, the page-record parser, and text sinks."""
