"""Crawl data processing: the user id list, app directory, raw responses, worklists and audits."""
