"""Topic analytics: trending topics, co-occurrence and topic-based repository similarity.

Each repository's topics are treated as a set: blank and duplicate entries are ignored, and topics
are compared by exact match.
"""
