"""Operations for preparing language-model training data: formatting, scoring, de-duplication, packing, search and sharding."""
