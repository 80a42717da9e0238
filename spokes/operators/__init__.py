"""DataFrame -> DataFrame steps over trips.

``harmonize`` and ``enrich`` build canonical and enriched trips; ``grouped``
holds the general operators (grouped statistics with support, top-N per
group, trailing ranges, both extremes); ``reports`` composes the six trip
reports from them; ``calendar``, ``stations``, ``bikes``, ``quality``,
``approx``, ``graph`` and ``learning`` hold the other analytics.
"""
