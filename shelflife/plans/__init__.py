"""Resumable pipelines that chain the library's steps over stored tables."""
