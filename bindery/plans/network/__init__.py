"""Analysis of the reader-book graph: hop distances, personalized PageRank, k-core and community detection."""
