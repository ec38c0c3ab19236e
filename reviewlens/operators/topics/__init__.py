"""Latent Dirichlet allocation (LDA), fitted with batch variational Bayes (Blei et al., 2003).

Each iteration is one Spark job: tasks infer the topic mixtures of their documents, and an
aggregation sums the expected counts per term. The model is a table with one row per term. Common
terms are broadcast, and the rest are joined to the documents that contain them.

Spark ML's LDA is not used because it needs the whole vocabulary in one matrix, while the review
vocabulary keeps growing, and because its topic ids change with the partitioning.
"""
