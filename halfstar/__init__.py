"""halfstar: rating analytics and additive rating models on Spark.

The library reads a ratings feed and a tagged film catalogue, validates and
splits the ratings, fits an explainable additive model (global mean, shrunk
film effect, shrunk user-by-genre effect and a guarded user residual), tunes
its penalties on repeated holdouts and scores new ratings, all as DataFrame
plans that Spark distributes.
"""

__version__ = "0.1.0"
