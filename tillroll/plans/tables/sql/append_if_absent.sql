WITH {{arrivals}}
FROM merged
