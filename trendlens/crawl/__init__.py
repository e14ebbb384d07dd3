"""Filter raw search responses, parse them into records and report crawl metrics.

Crawlers paginate through a search API and write every response unchanged to the landing zone. A
*search* is one crawler run's query for one language and creation year; the *grid* lists the
languages and years that each crawler is configured to search.
"""
