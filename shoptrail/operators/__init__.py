"""DataFrame transformations.

An operator that reuses an intermediate result, or needs its size, materializes it eagerly and
keeps it in the shared folder until the application ends. All other operators are lazy.
"""
