"""Training-data operators over text and vectors: language identification,
near-duplicate and substring removal, quality and toxicity scoring, exact
vector search, sharding, source mixing and sequence packing."""
