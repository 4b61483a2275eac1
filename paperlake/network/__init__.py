"""The co-author network.

The network is stored as authorships, one row per paper and author, rather than as edges between all
co-authors. A paper with thousands of authors therefore takes thousands of rows, not millions.
"""
