from sparedock.cli import main

raise SystemExit(main())
