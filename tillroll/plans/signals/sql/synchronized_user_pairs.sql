WITH {{links}}
FROM pairs
