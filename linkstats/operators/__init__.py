"""DataFrame-to-DataFrame operators: pages, links, graph, mentions, keyphrases."""
