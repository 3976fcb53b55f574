"""DataFrame-to-DataFrame transformations, independent of where the input is stored.

Most are lazy and only build a plan. Those that check for hot keys or need two passes run the first pass eagerly.
"""
