"""Readers and writers: feed tables, text files and watched folders."""
