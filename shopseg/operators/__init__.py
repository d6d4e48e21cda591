"""DataFrame operators: activity, features, quality, scaling, autoencoder, neighbours, density clustering, reports."""
