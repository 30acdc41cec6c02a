"""DataFrame transformations for cleaning, feature engineering, embedding, clustering and scoring."""
