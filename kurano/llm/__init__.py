"""Training-data preparation: near-duplicate links, language-model scores,
toxicity, vector and word search, chat formatting, sharding, packing, pseudonyms, benchmark
decontamination, repeated passages and spelling variants, each over whole tables and whole texts."""
